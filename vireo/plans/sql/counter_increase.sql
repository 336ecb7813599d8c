-- Reset-aware increase of counter series.
-- needs: clean_points
WITH s AS (SELECT DISTINCT metric, host, job, le FROM clean_points WHERE metric IN ('requests_total', 'request_latency_bucket')),
nn AS (
  SELECT metric, host, job, le, value AS v, lag(value) OVER w AS v1, lag(value, 2) OVER w AS v2,
         row_number() OVER (PARTITION BY metric, host, job, le ORDER BY ts DESC) = 1 AS is_last
  FROM clean_points WHERE metric IN ('requests_total', 'request_latency_bucket') AND value IS NOT NULL
  WINDOW w AS (PARTITION BY metric, host, job, le ORDER BY ts)
), inc AS (
  SELECT metric, host, job, le, sum(CASE WHEN v1 IS NULL THEN 0.0 WHEN v > v1 THEN CASE WHEN v1 < v2 THEN v ELSE v - v1 END
                                   WHEN v < v1 AND is_last THEN v ELSE 0.0 END) AS increase
  FROM nn GROUP BY ALL
)
SELECT s.metric, s.host, s.job, s.le, inc.increase FROM s LEFT JOIN inc
  ON s.metric = inc.metric AND s.host = inc.host AND s.job = inc.job AND s.le IS NOT DISTINCT FROM inc.le

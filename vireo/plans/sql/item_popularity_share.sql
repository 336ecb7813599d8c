-- Impressions per (type, item) in the selection window and the share of the type's total.
-- needs: valid_plays
WITH c AS (
  SELECT videotype, vid, CAST(sum(CASE WHEN play_ms > 60000 THEN 1 ELSE 0 END) AS BIGINT) AS n
  FROM valid_plays WHERE event_ts >= TIMESTAMP '2018-01-01' AND event_ts < TIMESTAMP '2018-01-18'
  GROUP BY videotype, vid
)
SELECT videotype, vid, n AS vid_impression_count, CAST(sum(n) OVER (PARTITION BY videotype) AS BIGINT) AS total_impression_count,
       n / nullif(sum(n) OVER (PARTITION BY videotype), 0) AS impression_score
FROM c

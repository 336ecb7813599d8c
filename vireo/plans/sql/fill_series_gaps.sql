-- Every series on the 576-point grid of the range.
-- needs: time_bucket_average
WITH s AS (SELECT DISTINCT metric, host, job, le FROM time_bucket_average),
g AS (SELECT s.*, unnest(generate_series(TIMESTAMPTZ '2018-01-20 00:00:00+00', TIMESTAMPTZ '2018-01-21 23:55:00+00', INTERVAL 5 MINUTE)) AS bucket FROM s)
SELECT g.metric, g.host, g.job, g.le, g.bucket, b.avg_value, b.n_points IS NULL AS filled
FROM g LEFT JOIN time_bucket_average b
  ON g.metric = b.metric AND g.host = b.host AND g.job = b.job AND g.le IS NOT DISTINCT FROM b.le AND g.bucket = b.bucket

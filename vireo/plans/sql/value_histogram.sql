-- Fixed-width histogram of cpu values with empty buckets.
-- needs: clean_points
WITH c AS (SELECT floor(value / 5) * 5 AS bucket, count(*) AS n FROM clean_points WHERE metric = 'cpu_usage' AND value IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(CAST(min(bucket) AS BIGINT), CAST(max(bucket) AS BIGINT), 5)) AS b FROM c)
SELECT CAST(g.b AS DOUBLE) AS bucket, coalesce(c.n, 0) AS count FROM g LEFT JOIN c ON c.bucket = g.b

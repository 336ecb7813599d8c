-- Expected daily partitions and whether they hold a valid play.
-- needs: per_ds_counts
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2017-12-30', DATE '2018-01-26', INTERVAL 1 DAY)) AS DATE) AS ds)
SELECT c.ds, coalesce(p.row_count, 0) AS row_count, coalesce(p.valid_count, 0) AS valid_count,
       coalesce(p.row_count, 0) > 0 AS exists, coalesce(p.valid_count, 0) >= 1 AS ready
FROM c LEFT JOIN per_ds_counts p ON p.ds = c.ds

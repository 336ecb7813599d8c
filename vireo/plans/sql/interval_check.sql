-- Day-over-week ratio checks.
-- needs: per_ds_counts
WITH l AS (SELECT ds, 'row_count' AS metric, row_count AS v FROM per_ds_counts UNION ALL SELECT ds, 'valid_count', valid_count FROM per_ds_counts)
SELECT a.ds, a.metric, a.v AS today, b.v AS earlier,
       CASE WHEN b.v IS NOT NULL AND least(a.v, b.v) <> 0 THEN greatest(a.v, b.v) / least(a.v, b.v) END AS ratio,
       coalesce(CASE WHEN b.v IS NOT NULL AND least(a.v, b.v) <> 0 THEN greatest(a.v, b.v) / least(a.v, b.v) END < 1.5, false) AS passed
FROM l a LEFT JOIN l b ON b.metric = a.metric AND b.ds = a.ds - INTERVAL 7 DAY

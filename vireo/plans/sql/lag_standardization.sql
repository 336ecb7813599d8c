-- Z-scores of lag positions with each shop's training means and deviations.
-- needs: revenue_lag_windows
WITH e AS (SELECT shop_id, day, split, unnest(lags) AS v, unnest(range(0, 56)) AS k FROM revenue_lag_windows),
s AS (SELECT shop_id, k, avg(v) AS m, stddev_pop(v) AS sd FROM e WHERE split = 'train' GROUP BY ALL),
z AS (SELECT e.shop_id, e.day, e.split, e.k, CASE WHEN s.sd <> 0 THEN (e.v - s.m) / s.sd END AS z FROM e LEFT JOIN s ON s.shop_id = e.shop_id AND s.k = e.k)
SELECT shop_id, day, split, list(z ORDER BY k) AS z FROM z GROUP BY ALL

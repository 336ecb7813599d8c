-- Shops reporting revenue per day against all known shops, 10% tolerance.
WITH k AS (SELECT count(DISTINCT shop_id) AS pass_value FROM daily_revenue),
d AS (SELECT day, count(DISTINCT shop_id) FILTER (WHERE revenue IS NOT NULL) AS n_shops FROM daily_revenue GROUP BY 1)
SELECT d.day, d.n_shops, k.pass_value, d.n_shops BETWEEN k.pass_value * 0.9 AND k.pass_value * 1.1 AS passed FROM d, k

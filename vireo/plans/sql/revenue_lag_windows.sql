-- 56-day log-revenue windows with every day usable.
WITH u AS (SELECT DISTINCT shop_id, day, ln(revenue) AS y FROM daily_revenue WHERE revenue > 0),
w AS (SELECT shop_id, day, y, list(y) OVER (PARTITION BY shop_id ORDER BY day ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) AS lags,
             first_value(day) OVER (PARTITION BY shop_id ORDER BY day ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) AS d0,
             count(*) OVER (PARTITION BY shop_id ORDER BY day ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) AS n FROM u)
SELECT shop_id, day, y AS target, lags, CASE WHEN day >= DATE '2017-11-11' THEN 'test' ELSE 'train' END AS split
FROM w WHERE n = 56 AND d0 = day - INTERVAL 56 DAY

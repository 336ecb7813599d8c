-- Month-to-date revenue against the same stretch of the month before.
WITH r AS (SELECT DISTINCT shop_id, day, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS v, CAST(day - INTERVAL 1 MONTH AS DATE) AS previous_day FROM daily_revenue),
m AS (SELECT a.shop_id, a.day, a.previous_day, sum(b.v) AS month_to_date
      FROM r a JOIN r b ON a.shop_id = b.shop_id AND date_trunc('month', a.day) = date_trunc('month', b.day) AND b.day <= a.day GROUP BY ALL),
p AS (SELECT a.shop_id, a.day, sum(b.v) AS previous_to_date
      FROM r a JOIN r b ON a.shop_id = b.shop_id AND date_trunc('month', a.previous_day) = date_trunc('month', b.day) AND b.day <= a.previous_day GROUP BY ALL)
SELECT shop_id, day, previous_day, month_to_date, previous_to_date,
       CASE WHEN previous_to_date <> 0 THEN 100 * (month_to_date - previous_to_date) / previous_to_date END AS change_percent
FROM m LEFT JOIN p USING (shop_id, day)

-- Each range summed over its single days.
WITH r AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue) FROM daily_revenue),
c AS (SELECT DISTINCT shop_id, last_day(day) AS as_of FROM r),
g AS (
  SELECT shop_id, as_of, 'This week' AS range, date_trunc('week', as_of)::DATE AS from_day, date_trunc('week', as_of)::DATE + 6 AS to_day FROM c
  UNION ALL SELECT shop_id, as_of, 'This month', date_trunc('month', as_of)::DATE, as_of FROM c
  UNION ALL SELECT shop_id, as_of, 'This year so far', date_trunc('year', as_of)::DATE, as_of FROM c
  UNION ALL SELECT shop_id, as_of, 'Previous week', date_trunc('week', as_of)::DATE - 7, date_trunc('week', as_of)::DATE - 1 FROM c
  UNION ALL SELECT shop_id, as_of, 'Previous month', (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE, date_trunc('month', as_of)::DATE - 1 FROM c
  UNION ALL SELECT shop_id, as_of, 'Previous year', (date_trunc('year', as_of) - INTERVAL 1 YEAR)::DATE, date_trunc('year', as_of)::DATE - 1 FROM c
  UNION ALL SELECT shop_id, as_of, 'Last 7 days', as_of - 6, as_of FROM c
  UNION ALL SELECT shop_id, as_of, 'Last 30 days', as_of - 29, as_of FROM c
  UNION ALL SELECT shop_id, as_of, 'Last 6 months', (as_of - INTERVAL 6 MONTH)::DATE + 1, as_of FROM c
  UNION ALL SELECT shop_id, as_of, 'Last 1 year', (as_of - INTERVAL 1 YEAR)::DATE + 1, as_of FROM c
  UNION ALL SELECT shop_id, as_of, 'Last 2 years', (as_of - INTERVAL 2 YEAR)::DATE + 1, as_of FROM c)
SELECT g.shop_id, g.as_of, g.range, g.from_day, g.to_day, sum(r.revenue) AS revenue, count(r.revenue) AS days
FROM g LEFT JOIN r ON r.shop_id = g.shop_id AND r.day BETWEEN g.from_day AND g.to_day
GROUP BY ALL

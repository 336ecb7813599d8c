-- Shops on a full calendar from first to last day.
WITH r AS (SELECT DISTINCT * FROM daily_revenue),
c AS (SELECT shop_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY shop_id)
SELECT c.shop_id, c.day, r.revenue, r.shop_id IS NULL AS is_gap FROM c LEFT JOIN r ON r.shop_id = c.shop_id AND r.day = c.day

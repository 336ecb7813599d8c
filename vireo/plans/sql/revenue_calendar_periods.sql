-- Revenue per calendar period, joined with the period before and the same period a year before.
WITH r AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue) FROM daily_revenue),
u AS (SELECT unnest(['week', 'month', 'quarter', 'year']) AS unit),
p AS (
  SELECT shop_id, unit, date_trunc(unit, day)::DATE AS period_start, sum(revenue) AS sum, avg(revenue) AS avg, min(revenue) AS min, max(revenue) AS max,
    arg_max(revenue, day) FILTER (revenue IS NOT NULL) AS last, count(revenue) AS days, count(DISTINCT day) FILTER (revenue IS NOT NULL) AS covered
  FROM r, u GROUP BY ALL),
s AS (
  SELECT *, CASE unit WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END AS step,
    CASE unit WHEN 'week' THEN INTERVAL 364 DAY ELSE INTERVAL 1 YEAR END AS year_step FROM p)
SELECT s.shop_id, s.unit, s.period_start, s.sum, s.avg, s.min, s.max, s.last, s.days,
  s.covered = date_diff('day', s.period_start, (s.period_start + s.step)::DATE) AS complete,
  CASE WHEN a.sum <> 0 THEN 100 * (s.sum - a.sum) / a.sum END AS change_previous,
  CASE WHEN b.sum <> 0 THEN 100 * (s.sum - b.sum) / b.sum END AS change_year
FROM s
LEFT JOIN p a ON a.shop_id = s.shop_id AND a.unit = s.unit AND a.period_start = (s.period_start - s.step)::DATE
LEFT JOIN p b ON b.shop_id = s.shop_id AND b.unit = s.unit AND b.period_start = (s.period_start - s.year_step)::DATE

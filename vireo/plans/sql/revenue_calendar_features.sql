-- Calendar one-hots per shop and day.
SELECT shop_id, day,
  CAST(weeknum = 1 AS INT) AS wd_1, CAST(weeknum = 2 AS INT) AS wd_2, CAST(weeknum = 3 AS INT) AS wd_3, CAST(weeknum = 4 AS INT) AS wd_4,
  CAST(weeknum = 5 AS INT) AS wd_5, CAST(weeknum = 6 AS INT) AS wd_6, CAST(weeknum = 7 AS INT) AS wd_7,
  CAST(season = 1 AS INT) AS season_1, CAST(season = 2 AS INT) AS season_2, CAST(season = 3 AS INT) AS season_3, CAST(season = 4 AS INT) AS season_4,
  CAST(coalesce(holiday, 0) AS INT) AS holiday
FROM (SELECT DISTINCT * FROM daily_revenue)

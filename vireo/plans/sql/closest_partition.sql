-- Nearest partitions around each target date.
WITH p AS (SELECT DISTINCT CAST(ds AS DATE) AS d FROM play_events),
t AS (SELECT CAST(unnest(generate_series(DATE '2017-12-25', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS target),
x AS (SELECT target, (SELECT max(d) FROM p WHERE d <= target) AS before, (SELECT min(d) FROM p WHERE d >= target) AS after FROM t)
SELECT target, before, after,
       CASE WHEN before IS NULL THEN after WHEN after IS NULL THEN before WHEN target - before <= after - target THEN before ELSE after END AS closest
FROM x

-- Least-squares trend of memory over the last hour, predicted an hour ahead.
-- needs: clean_points
WITH p AS (SELECT host, job, ts, value, epoch(ts) - epoch(TIMESTAMPTZ '2018-01-22 00:00:00+00') AS x FROM clean_points
           WHERE metric = 'mem_usage' AND value IS NOT NULL AND ts >= TIMESTAMPTZ '2018-01-21 23:00:00+00' AND ts < TIMESTAMPTZ '2018-01-22 00:00:00+00')
SELECT host, job, count(*) AS n_points, regr_slope(value, x) AS slope, regr_intercept(value, x) + regr_slope(value, x) * 3600 AS predicted
FROM p GROUP BY ALL HAVING count(*) >= 2 AND count(DISTINCT ts) >= 2

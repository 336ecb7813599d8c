-- Valid plays per hour with empty hours as zero.
-- needs: valid_parsed
WITH g AS (SELECT unnest(generate_series(TIMESTAMP '2017-12-30 00:00:00', TIMESTAMP '2018-01-23 23:00:00', INTERVAL 1 HOUR)) AS hour_ts),
c AS (SELECT date_trunc('hour', event_ts) AS hour_ts, count(*) AS plays FROM valid_parsed GROUP BY 1)
SELECT g.hour_ts, coalesce(c.plays, 0) AS plays FROM g LEFT JOIN c ON g.hour_ts = c.hour_ts

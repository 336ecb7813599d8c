-- One-minute then one-hour roll-up with a coverage rule.
-- needs: clean_points
WITH m AS (SELECT metric, host, job, le, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute, avg(value) AS v FROM clean_points GROUP BY ALL),
h AS (SELECT metric, host, job, le, to_timestamp(floor(epoch(minute) / 3600) * 3600) AS hour, CAST(count(v) AS INT) AS known_minutes, avg(v) AS mean FROM m GROUP BY ALL)
SELECT metric, host, job, le, hour, known_minutes, CASE WHEN known_minutes / 60.0 >= 0.5 THEN mean END AS value FROM h

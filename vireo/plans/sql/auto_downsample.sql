-- Two-minute buckets (the snapped step for 1,500 points over two days) inside the range.
-- needs: clean_points
SELECT metric, host, job, le, to_timestamp(floor(epoch(ts) / 120) * 120) AS bucket, avg(value) AS avg_value, CAST(120000 AS BIGINT) AS interval_ms
FROM clean_points WHERE ts >= TIMESTAMPTZ '2018-01-20 00:00:00+00' AND ts < TIMESTAMPTZ '2018-01-22 00:00:00+00' GROUP BY ALL

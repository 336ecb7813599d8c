-- Nearest-boundary five-minute buckets in an inclusive range.
-- needs: clean_points
SELECT host, job, make_timestamp(CAST(floor(epoch_ms(ts) / 300000 + 0.5) AS BIGINT) * 300000 * 1000) AS bucket, avg(value) AS avg_value
FROM clean_points WHERE metric = 'cpu_usage' AND ts >= TIMESTAMPTZ '2018-01-20 06:00:00+00' AND ts <= TIMESTAMPTZ '2018-01-20 12:00:00+00'
GROUP BY ALL

-- Hourly sums and maxima of request counters, two alignments.
-- needs: clean_points
SELECT 'epoch' AS align, host, job, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bucket, sum(value) AS sum, max(value) AS max, count(*) AS n
FROM clean_points WHERE metric = 'requests_total' AND value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'from', host, job, to_timestamp(epoch(TIMESTAMPTZ '2018-01-20 00:30:00+00') + floor((epoch(ts) - epoch(TIMESTAMPTZ '2018-01-20 00:30:00+00')) / 3600) * 3600), sum(value), max(value), count(*)
FROM clean_points WHERE metric = 'requests_total' AND value IS NOT NULL AND ts >= TIMESTAMPTZ '2018-01-20 00:30:00+00' GROUP BY ALL

-- Cpu series picked by tag conditions, with summary flags.
-- needs: clean_points
SELECT host, job, avg(value) AS avg, max(value) AS max, avg(value) > 40 AS average_above, max(value) <= 95 AS maximum_below
FROM clean_points WHERE metric = 'cpu_usage' AND regexp_full_match(host, 'worker-[0-9]+-0[0-4]') AND job <> 'gateway'
GROUP BY ALL HAVING count(value) > 0

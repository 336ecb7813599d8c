-- Host numbers extracted by a regex, sorted numerically.
WITH v AS (SELECT DISTINCT regexp_extract(host, '^worker-[0-9]+-([0-9]+)$', 1) AS value FROM metric_points WHERE regexp_full_match(host, 'worker-[0-9]+-([0-9]+)')),
n AS (SELECT value, CAST(coalesce(try_cast(nullif(regexp_extract(value, '([0-9]+)', 1), '') AS BIGINT), -1) AS BIGINT) AS sort_number FROM v)
SELECT value, sort_number, CAST(row_number() OVER (ORDER BY sort_number, value) AS INT) AS position FROM n

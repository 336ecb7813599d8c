-- Series with at least one non-null, non-zero value.
-- needs: clean_points
SELECT metric, host, job, le, count(*) AS n_points, count(value) AS n_non_null, count(*) FILTER (WHERE value = 0) AS n_zero
FROM clean_points GROUP BY ALL HAVING count(*) FILTER (WHERE value <> 0) > 0

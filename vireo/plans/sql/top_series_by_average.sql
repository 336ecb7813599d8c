-- Five highest-average and five most-deviant cpu series.
-- needs: clean_points
WITH s AS (SELECT job || '.' || host || '.' || metric AS name, avg(value) AS a, var_pop(value) AS v FROM clean_points WHERE metric = 'cpu_usage' GROUP BY ALL HAVING count(value) > 0),
k AS (SELECT 'highest_average' AS kind, name, a AS score FROM s UNION ALL SELECT 'most_deviant', name, v FROM s),
r AS (SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY score DESC, name) AS INT) AS rank, name, score FROM k)
SELECT * FROM r WHERE rank <= 5

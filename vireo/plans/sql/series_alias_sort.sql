-- Aliases and ranks of cpu series.
-- needs: clean_points
WITH s AS (SELECT job || '.' || host || '.' || metric AS name, max(value) AS max, sum(value) AS total FROM clean_points WHERE metric = 'cpu_usage' GROUP BY ALL)
SELECT name, split_part(name, '.', 2) AS alias_node, regexp_replace(name, 'worker-([0-9]+)-([0-9]+)', 'w\1.\2', 'g') AS alias_sub, max, total,
       CAST(row_number() OVER (ORDER BY max IS NULL, max DESC, name) AS INT) AS rank_by_max,
       CAST(row_number() OVER (ORDER BY total IS NULL, total DESC, name) AS INT) AS rank_by_total
FROM s

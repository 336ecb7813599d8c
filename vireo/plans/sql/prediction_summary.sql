-- Per model means of element errors against truth.
-- needs: scored_pairs
WITH e AS (SELECT deployment, unit, truth, unnest("values") AS s FROM scored_pairs),
u AS (SELECT DISTINCT deployment, unit FROM scored_pairs),
a AS (SELECT deployment, unit, count(*) AS n, avg(s) AS mean_score, avg(abs(s - truth)) AS mean_abs_err, avg((s - truth) ^ 2) AS mean_sq_err FROM e WHERE s IS NOT NULL GROUP BY ALL)
SELECT u.deployment, u.unit, coalesce(a.n, 0) AS n, a.mean_score, a.mean_abs_err, a.mean_sq_err, coalesce(a.n > 0 AND a.mean_abs_err < 0.5, false) AS passed
FROM u LEFT JOIN a USING (deployment, unit)

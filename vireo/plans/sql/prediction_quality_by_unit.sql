-- AUC (brute-force pairs), log loss and RMSE per served model.
-- needs: scored_pairs
WITH s AS (SELECT deployment, unit, "values"[1] AS score, truth FROM scored_pairs WHERE "values"[1] IS NOT NULL),
a AS (SELECT p.deployment, p.unit, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) / count(*) AS auc
      FROM s p JOIN s n ON p.deployment = n.deployment AND p.unit = n.unit AND p.truth = 1 AND n.truth = 0 GROUP BY ALL),
m AS (SELECT deployment, unit, count(*) AS n,
             round(avg(-(truth * ln(least(greatest(score, 1e-11), 1 - 1e-11)) + (1 - truth) * ln(1 - least(greatest(score, 1e-11), 1 - 1e-11)))), 4) AS logloss,
             sqrt(round(avg((score - truth) ^ 2), 4)) AS rmse FROM s GROUP BY ALL)
SELECT m.deployment, m.unit, m.n, round(a.auc, 4) AS auc, m.logloss, m.rmse FROM m LEFT JOIN a USING (deployment, unit)

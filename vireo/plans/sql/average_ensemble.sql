-- Element-wise mean of model-b and model-c outputs of ranker requests.
WITH e AS (SELECT puid, unit, arg_min("values", ts) AS v FROM pred_responses WHERE deployment = 'ranker' AND "values" IS NOT NULL AND unit IN ('model-b', 'model-c') GROUP BY puid, unit),
p AS (SELECT b.puid, b.v AS bv, c.v AS cv FROM e b JOIN e c ON b.puid = c.puid AND b.unit = 'model-b' AND c.unit = 'model-c')
SELECT puid, 2 AS n_models, list_transform(range(1, len(bv) + 1), lambda i: (bv[i] + cv[i]) / 2) AS "values" FROM p WHERE len(bv) = len(cv)

-- Earliest model output per (puid, unit) with the earliest fed-back truth.
WITH o AS (SELECT puid, unit, deployment, "values" FROM (SELECT *, row_number() OVER (PARTITION BY puid, unit ORDER BY ts) AS r FROM pred_responses WHERE "values" IS NOT NULL) WHERE r = 1),
t AS (SELECT puid, arg_min(truth, (ts, truth)) AS truth FROM feedback WHERE truth IS NOT NULL GROUP BY puid)
SELECT o.*, t.truth FROM o JOIN t USING (puid)

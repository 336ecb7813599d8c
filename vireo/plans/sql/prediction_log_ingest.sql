-- Distinct response rows with their UTC day; rows lacking puid or ts excluded.
SELECT DISTINCT puid, ts, deployment, unit, branch, shape, "values", CAST(ts AS DATE) AS day
FROM pred_responses WHERE puid IS NOT NULL AND ts IS NOT NULL

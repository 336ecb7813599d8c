-- Well-formed request tensors split into instances.
WITH d AS (SELECT DISTINCT * FROM pred_requests),
g AS (SELECT * FROM d WHERE len(shape) = 2 AND shape[1] > 0 AND shape[2] > 0 AND len("values") = shape[1] * shape[2])
SELECT puid, ts, deployment, CAST(i AS INT) AS row_idx, "values"[i * shape[2] + 1 : (i + 1) * shape[2]] AS features
FROM g, LATERAL range(0, shape[1]) AS r(i)

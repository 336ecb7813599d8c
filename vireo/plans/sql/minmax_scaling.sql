-- Tensor cells scaled by the tensor's min and max.
WITH d AS (SELECT DISTINCT puid, ts, "values" FROM pred_requests),
m AS (SELECT puid, ts, "values", list_min("values") AS lo, list_max("values") AS hi FROM d)
SELECT puid, ts, lo, hi, list_transform("values", lambda v: CASE WHEN v IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END) AS scaled FROM m

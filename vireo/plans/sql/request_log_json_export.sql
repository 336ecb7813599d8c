-- The request log as it is (the export must read back equal).
SELECT puid, ts, deployment, tags, shape, "values" FROM pred_requests

-- Cleaned series with their series name.
-- needs: clean_points
SELECT metric || '{host="' || host || '",job="' || job || '"' || CASE WHEN le IS NOT NULL THEN ',le="' || le || '"' ELSE '' END || '}' AS series_name,
       metric, host, job, le, ts, value
FROM clean_points

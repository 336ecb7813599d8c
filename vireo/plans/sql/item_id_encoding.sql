-- Dense ids of distinct vids in text order, and the same ids shifted by N.
WITH v AS (SELECT vid, row_number() OVER (ORDER BY vid) AS pos, count(*) OVER () AS n FROM (SELECT DISTINCT vid FROM video_info))
SELECT vid, 1 AS encodingtype, CAST(pos AS BIGINT) AS encodingid, CAST(2 * n AS BIGINT) AS max_encodingid FROM v
UNION ALL
SELECT vid, 2, CAST(pos + n AS BIGINT), CAST(2 * n AS BIGINT) FROM v

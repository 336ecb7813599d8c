-- Weighted token vectors of distinct catalog lines over the type vocabulary.
-- needs: tag_vocabulary
WITH lines AS (SELECT DISTINCT * FROM video_info),
tok AS (
  SELECT videotype, vid, 'NULL' AS token, true AS sentinel FROM lines
  UNION ALL
  SELECT videotype, vid, unnest(string_split_regex(category, '[|,\s]')), false FROM lines WHERE category IS NOT NULL
  UNION ALL
  SELECT videotype, vid, unnest(string_split_regex(taginfo, '[|,\s]')), false FROM lines WHERE taginfo IS NOT NULL
)
SELECT t.videotype, t.vid, v.idx, CAST(sum(v.weight) AS BIGINT) AS weight
FROM tok t JOIN tag_vocabulary v ON t.videotype = v.videotype AND t.token = v.token
WHERE t.sentinel OR (t.token <> '' AND t.token <> 'NULL')
GROUP BY t.videotype, t.vid, v.idx
HAVING sum(v.weight) > 0

-- Tokens used at least twice per type, indexed by falling count then token.
WITH tok AS (
  SELECT videotype, 'NULL' AS token, true AS sentinel FROM video_info
  UNION ALL
  SELECT videotype, unnest(string_split_regex(category, '[|,\s]')), false FROM video_info WHERE category IS NOT NULL
  UNION ALL
  SELECT videotype, unnest(string_split_regex(taginfo, '[|,\s]')), false FROM video_info WHERE taginfo IS NOT NULL
), c AS (
  SELECT videotype, token, count(*) AS token_count FROM tok
  WHERE sentinel OR (token <> '' AND token <> 'NULL')
  GROUP BY videotype, token
)
SELECT videotype, token, token_count,
       CAST(row_number() OVER (PARTITION BY videotype ORDER BY token_count DESC, token) - 1 AS INT) AS idx,
       CAST(CASE WHEN token IN ('亲子', '越剧', '京剧', '少儿') THEN 4 ELSE 2 END AS INT) AS weight
FROM c WHERE token_count >= 2

-- Newest 100 annotations in the range carrying the keys deploy and env.
WITH a AS (SELECT DISTINCT * FROM annotations),
h AS (SELECT * FROM a WHERE ts BETWEEN TIMESTAMPTZ '2018-01-20 06:00:00+00' AND TIMESTAMPTZ '2018-01-21 18:00:00+00' AND tags IS NOT NULL
  AND len(list_filter(tags, lambda x: trim(split_part(trim(x), ':', 1)) = 'deploy')) > 0
  AND len(list_filter(tags, lambda x: trim(split_part(trim(x), ':', 1)) = 'env')) > 0)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, ann_id NULLS LAST, text NULLS LAST, to_json(tags) NULLS LAST) AS INT) AS rank, ann_id, ts, source, text, tags
FROM h ORDER BY rank LIMIT 100

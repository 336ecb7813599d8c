-- Distinct catalog lines, trimmed, missing markers as null, token lists.
WITH d AS (SELECT DISTINCT * FROM video_info),
c AS (SELECT regexp_replace(vid, '^\s+|\s+$', '', 'g') AS vid, regexp_replace(videotype, '^\s+|\s+$', '', 'g') AS videotype,
             regexp_replace(vname, '^\s+|\s+$', '', 'g') AS vname, regexp_replace(issueyear, '^\s+|\s+$', '', 'g') AS issueyear,
             regexp_replace(score, '^\s+|\s+$', '', 'g') AS score, category, taginfo FROM d)
SELECT nullif(nullif(vid, 'NULL'), '') AS vid, nullif(nullif(videotype, 'NULL'), '') AS videotype, nullif(nullif(vname, 'NULL'), '') AS vname,
       CASE WHEN regexp_full_match(issueyear, '[0-9]+') THEN try_cast(issueyear AS INT) END AS issueyear,
       try_cast(score AS DOUBLE) AS score,
       coalesce(list_filter(string_split_regex(category, '[|,\s]'), lambda t: t <> '' AND t <> 'NULL'), []) AS category_tokens,
       coalesce(list_filter(string_split_regex(taginfo, '[|,\s]'), lambda t: t <> '' AND t <> 'NULL'), []) AS tag_tokens
FROM c

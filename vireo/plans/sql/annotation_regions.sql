-- Regions from start and end events, lone halves closed at the range.
WITH g AS (
  SELECT region_id, count(*) AS n, min(ts) AS t0, max(ts) AS t1, bool_or(ann_id = region_id) AS is_start,
         arg_min({'source': source, 'text': text, 'tags': tags}, (ts, ann_id IS NULL, ann_id, text)) AS f
  FROM annotations WHERE region_id <> 0 GROUP BY region_id
)
SELECT region_id,
  CASE WHEN n = 1 AND NOT coalesce(is_start, false) THEN TIMESTAMPTZ '2018-01-20 00:00:00.001+00' ELSE t0 END AS ts,
  CASE WHEN n = 1 AND coalesce(is_start, false) THEN TIMESTAMPTZ '2018-01-21 23:59:59.999+00' ELSE t1 END AS ts_end,
  f.source, f.text, f.tags
FROM g

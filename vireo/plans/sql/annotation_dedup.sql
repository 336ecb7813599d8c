-- One annotation per id, non panel-alert copies first; id-less rows all kept.
SELECT ann_id, region_id, ts, source, text, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY ann_id ORDER BY source IS NOT DISTINCT FROM 'panel-alert', ts, text NULLS LAST, to_json(tags) NULLS LAST) AS r
  FROM annotations WHERE ann_id IS NOT NULL) WHERE r = 1
UNION ALL
SELECT ann_id, region_id, ts, source, text, tags FROM annotations WHERE ann_id IS NULL

-- Valid plays per day in overlapping length buckets.
-- needs: valid_parsed
SELECT day, bucket, count(*) AS count FROM (
  SELECT day, 'short' AS bucket FROM valid_parsed WHERE play_ms < 60000
  UNION ALL SELECT day, 'impression' FROM valid_parsed WHERE play_ms > 60000
  UNION ALL SELECT day, 'long' FROM valid_parsed WHERE play_ms >= 1800000
  UNION ALL SELECT day, 'unknown' FROM valid_parsed WHERE play_ms IS NULL
) GROUP BY ALL

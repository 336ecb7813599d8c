-- Ten most-impressed items per (user, hour, type) in the selection window.
-- needs: valid_plays
WITH c AS (
  SELECT hid, hour, videotype, vid, CAST(sum(CASE WHEN play_ms > 60000 THEN 1 ELSE 0 END) AS BIGINT) AS impression_count
  FROM valid_plays
  WHERE event_ts >= TIMESTAMP '2018-01-01' AND event_ts < TIMESTAMP '2018-01-18' AND hid IS NOT NULL
  GROUP BY hid, hour, videotype, vid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hid, hour, videotype ORDER BY impression_count DESC, vid) AS rank FROM c
)
SELECT hid, CAST(hour AS INT) AS hour, videotype, vid, impression_count, CAST(rank AS INT) AS rank FROM r WHERE rank <= 10

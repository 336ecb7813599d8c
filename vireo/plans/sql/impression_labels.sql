-- Impressions per split, user and item; one play counts once per catalogued type of its item.
-- needs: valid_plays
WITH v AS (
  SELECT *, CASE WHEN event_ts >= TIMESTAMP '2018-01-01' AND event_ts < TIMESTAMP '2018-01-18' THEN 'train'
                 WHEN event_ts >= TIMESTAMP '2018-01-18' AND event_ts < TIMESTAMP '2018-01-21' THEN 'val'
                 WHEN event_ts >= TIMESTAMP '2018-01-21' AND event_ts < TIMESTAMP '2018-01-23' THEN 'test' END AS split
  FROM valid_plays
)
SELECT split, hid, vid, CAST(sum(CASE WHEN play_ms > 60000 THEN 1 ELSE 0 END) AS BIGINT) AS impression_count,
       CAST(CASE WHEN sum(CASE WHEN play_ms > 60000 THEN 1 ELSE 0 END) > 0 THEN 1 ELSE 0 END AS INT) AS label
FROM v WHERE split IS NOT NULL AND hid IS NOT NULL
GROUP BY split, hid, vid

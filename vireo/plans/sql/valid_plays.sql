-- Valid plays joined to the distinct (vid, videotype) pairs of the catalog.
WITH p AS (
  SELECT try_strptime(servertime, '%m/%d/%Y %I:%M:%S %p') AS event_ts, hid, vid,
         try_strptime(starttime, '%Y-%m-%d %H:%M:%S') AS s, try_strptime(endtime, '%Y-%m-%d %H:%M:%S') AS e,
         realplaytime
  FROM play_events
  WHERE vid <> '0' AND cmdid = '13' AND playevent = 'end' AND errorcode = 'NULL' AND realplaytime <> '0'
), t AS (
  SELECT event_ts, CAST(event_ts AS DATE) AS day, hour(event_ts) AS hour, hid, vid,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN greatest(epoch_ms(e) - epoch_ms(s), 1)
              ELSE try_cast(realplaytime AS BIGINT) END AS play_ms
  FROM p WHERE event_ts IS NOT NULL
)
SELECT t.event_ts, t.day, t.hour, t.hid, t.vid, c.videotype, t.play_ms, coalesce(t.play_ms > 60000, false) AS impression
FROM t JOIN (SELECT DISTINCT vid, videotype FROM video_info) c ON t.vid = c.vid

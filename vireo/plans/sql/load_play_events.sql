-- Typed player log rows with a parseable server time.
WITH p AS (
  SELECT try_strptime(servertime, '%m/%d/%Y %I:%M:%S %p') AS event_ts, *,
         try_strptime(starttime, '%Y-%m-%d %H:%M:%S') AS start_ts, try_strptime(endtime, '%Y-%m-%d %H:%M:%S') AS end_ts
  FROM play_events
)
SELECT event_ts, CAST(event_ts AS DATE) AS day, CAST(hour(event_ts) AS INT) AS hour, hid, vid, cmdid, playevent, errorcode, start_ts, end_ts,
       CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL THEN greatest(epoch_ms(end_ts) - epoch_ms(start_ts), 1) ELSE try_cast(realplaytime AS BIGINT) END AS play_ms,
       coalesce(vid <> '0' AND cmdid = '13' AND playevent = 'end' AND errorcode = 'NULL' AND realplaytime <> '0', false) AS is_valid,
       CAST(ds AS DATE) AS ds, CAST(ds AS DATE) > CAST(event_ts AS DATE) AS late
FROM p WHERE event_ts IS NOT NULL

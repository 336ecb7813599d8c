-- Valid log rows with parseable server time, day and play duration.
SELECT CAST(t AS DATE) AS day, t AS event_ts, hid,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN greatest(epoch_ms(e) - epoch_ms(s), 1) ELSE try_cast(realplaytime AS BIGINT) END AS play_ms
FROM (SELECT try_strptime(servertime, '%m/%d/%Y %I:%M:%S %p') AS t, try_strptime(starttime, '%Y-%m-%d %H:%M:%S') AS s,
             try_strptime(endtime, '%Y-%m-%d %H:%M:%S') AS e, * FROM play_events
      WHERE vid <> '0' AND cmdid = '13' AND playevent = 'end' AND errorcode = 'NULL' AND realplaytime <> '0')
WHERE t IS NOT NULL

-- The 500 newest log rows by server time.
SELECT t AS event_ts, servertime, hid, vid, cmdid, playevent, errorcode, realplaytime, starttime, endtime, ds
FROM (SELECT try_strptime(servertime, '%m/%d/%Y %I:%M:%S %p') AS t, * FROM play_events) WHERE t IS NOT NULL
ORDER BY t DESC, hid NULLS LAST, vid NULLS LAST, starttime NULLS LAST, realplaytime NULLS LAST LIMIT 500

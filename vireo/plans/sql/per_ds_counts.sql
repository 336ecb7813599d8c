-- Rows, valid rows and devices per delivery date.
SELECT CAST(ds AS DATE) AS ds, count(*) AS row_count,
       count(*) FILTER (WHERE vid <> '0' AND cmdid = '13' AND playevent = 'end' AND errorcode = 'NULL' AND realplaytime <> '0') AS valid_count,
       count(DISTINCT hid) AS distinct_devices
FROM play_events GROUP BY 1

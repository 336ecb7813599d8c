-- Ten vids with the most log rows per delivery date.
WITH c AS (SELECT CAST(ds AS DATE) AS ds, vid, count(*) AS n FROM play_events GROUP BY ALL),
r AS (SELECT ds, CAST(row_number() OVER (PARTITION BY ds ORDER BY n DESC, vid) AS INT) AS rank, vid, n FROM c)
SELECT * FROM r WHERE rank <= 10

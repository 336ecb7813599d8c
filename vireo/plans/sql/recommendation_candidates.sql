-- Up to 100 related items per (user, hour) reached from seeds, minus seeded movies.
-- needs: user_hour_seeds, related_items
WITH c AS (
  SELECT s.hid, s.hour, r.vid_rec AS vid, max(r.rankscore) AS rankscore
  FROM user_hour_seeds s JOIN related_items r ON s.vid = r.vid
  WHERE NOT EXISTS (SELECT 1 FROM user_hour_seeds m WHERE m.videotype = 'movie' AND m.hid = s.hid AND m.hour = s.hour AND m.vid = r.vid_rec)
  GROUP BY s.hid, s.hour, r.vid_rec
), r AS (SELECT *, row_number() OVER (PARTITION BY hid, hour ORDER BY rankscore DESC, vid) AS rank FROM c)
SELECT hid, CAST(hour AS INT) AS hour, vid, rankscore, CAST(rank AS INT) AS rank FROM r WHERE rank <= 100

-- Top 100 neighbours per item by similarity x popularity share, from all pairs.
-- needs: item_similarity_all_pairs, item_popularity_share
WITH s AS (
  SELECT p.vid, p.vid_rec, max(p.dist * s.impression_score) AS rankscore
  FROM item_similarity_all_pairs p
  JOIN item_popularity_share s ON s.videotype = p.videotype AND s.vid = p.vid_rec
  WHERE p.dist IS NOT NULL AND s.impression_score IS NOT NULL
  GROUP BY p.vid, p.vid_rec
), r AS (SELECT *, row_number() OVER (PARTITION BY vid ORDER BY rankscore DESC, vid_rec) AS rank FROM s)
SELECT vid, vid_rec, rankscore, CAST(rank AS INT) AS rank FROM r WHERE rank <= 100

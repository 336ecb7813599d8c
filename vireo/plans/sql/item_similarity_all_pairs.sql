-- Brute-force cosine similarity of every ordered same-type pair (test reference only).
-- needs: item_tag_vectors, item_norms
WITH dots AS (
  SELECT a.videotype, a.vid, b.vid AS vid_rec, sum(a.weight * b.weight) AS dot
  FROM item_tag_vectors a JOIN item_tag_vectors b ON a.videotype = b.videotype AND a.idx = b.idx
  GROUP BY a.videotype, a.vid, b.vid
)
SELECT na.videotype, na.vid, nb.vid AS vid_rec,
       CASE WHEN na.norm * nb.norm > 0 THEN coalesce(d.dot, 0) / (na.norm * nb.norm) END AS dist
FROM item_norms na JOIN item_norms nb ON na.videotype = nb.videotype
LEFT JOIN dots d ON d.videotype = na.videotype AND d.vid = na.vid AND d.vid_rec = nb.vid

-- Euclidean norm of every catalogued (type, item) vector; 0 without entries.
-- needs: item_tag_vectors
SELECT i.videotype, i.vid, sqrt(coalesce(sum(CAST(w.weight AS DOUBLE) * w.weight), 0)) AS norm
FROM (SELECT DISTINCT videotype, vid FROM video_info) i
LEFT JOIN item_tag_vectors w ON i.videotype = w.videotype AND i.vid = w.vid
GROUP BY i.videotype, i.vid

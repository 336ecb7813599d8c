-- Sorted distinct '2:<id>:<count>' features per user from the training split.
-- needs: impression_labels, item_id_encoding
WITH f AS (
  SELECT l.hid, '2:' || e.encodingid || ':' || l.impression_count AS feature
  FROM impression_labels l JOIN item_id_encoding e ON l.vid = e.vid AND e.encodingtype = 2
  WHERE l.split = 'train'
), h AS (SELECT hid, list_sort(list(DISTINCT feature)) AS history FROM f GROUP BY hid)
SELECT hid, history, array_to_string(history, ' ') AS history_text FROM h

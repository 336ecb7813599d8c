-- Sigmoid of instance means against the mean of all instance means.
-- needs: request_instances
WITH m AS (SELECT puid, ts, row_idx, list_avg(features) AS mean_value FROM request_instances)
SELECT puid, ts, row_idx, mean_value, 1 / (1 + exp(-(mean_value - (SELECT avg(mean_value) FROM m)))) AS score FROM m

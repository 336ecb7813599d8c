-- Hourly service report per deployment.
WITH q AS (SELECT puid, min(ts) AS ts, count(DISTINCT ts) - 1 AS retries FROM pred_requests GROUP BY puid),
d AS (SELECT puid, min(deployment) AS deployment FROM pred_requests JOIN q USING (puid, ts) GROUP BY puid),
a AS (SELECT puid, min(ts) AS answered FROM pred_responses GROUP BY puid),
f AS (SELECT puid, reward FROM feedback WHERE reward IS NOT NULL QUALIFY row_number() OVER (PARTITION BY puid ORDER BY ts, reward) = 1)
SELECT deployment, date_trunc('hour', ts) AS hour, count(*) AS requests, CAST(sum(retries) AS BIGINT) AS retries,
       count(*) FILTER (WHERE answered IS NULL) AS unanswered, quantile_disc((epoch_us(answered) - epoch_us(ts)) / 1000, 0.95) AS p95_ms,
       count(reward) AS rewarded, avg(reward) AS mean_reward
FROM q JOIN d USING (puid) LEFT JOIN a USING (puid) LEFT JOIN f USING (puid) GROUP BY ALL

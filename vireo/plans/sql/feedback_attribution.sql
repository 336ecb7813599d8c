-- Rewards credited to every unit on the request's route.
WITH f AS (SELECT puid, reward FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY ts, reward NULLS LAST) AS r FROM feedback) WHERE r = 1),
u AS (SELECT DISTINCT puid, deployment, unit FROM pred_responses)
SELECT u.deployment, u.unit, count(*) AS feedback_count, count(f.reward) AS reward_count, sum(f.reward) AS reward_sum,
       sum(f.reward) / nullif(count(f.reward), 0) AS mean_reward
FROM f JOIN u USING (puid) GROUP BY ALL

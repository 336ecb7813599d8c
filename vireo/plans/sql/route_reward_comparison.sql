-- Branches of a router compared with its branch 0.
WITH t AS (
  SELECT deployment, unit, puid, branch FROM pred_responses WHERE branch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY deployment, unit, puid ORDER BY ts, branch) = 1),
f AS (
  SELECT puid, reward FROM feedback WHERE reward IS NOT NULL AND NOT isnan(reward)
  QUALIFY row_number() OVER (PARTITION BY puid ORDER BY ts, reward) = 1),
b AS (
  SELECT deployment, unit, branch, count(*) AS requests, count(reward) AS rewarded, avg(reward) AS mean_reward, stddev_samp(reward) AS deviation
  FROM t LEFT JOIN f USING (puid) GROUP BY ALL),
d AS (
  SELECT b.*, b.mean_reward - z.mean_reward AS difference, 1.96 * sqrt(b.deviation ** 2 / b.rewarded + z.deviation ** 2 / z.rewarded) AS reach
  FROM b LEFT JOIN b z ON z.deployment = b.deployment AND z.unit = b.unit AND z.branch = 0 AND b.branch <> 0)
SELECT * EXCLUDE (reach), difference - reach AS low, difference + reach AS high FROM d

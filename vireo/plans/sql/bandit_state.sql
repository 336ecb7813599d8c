-- Epsilon-greedy router successes, tries and best branch.
WITH r AS (SELECT puid, arg_min(branch, (ts, branch)) AS branch FROM pred_responses WHERE unit = 'eg-router' GROUP BY puid),
q AS (SELECT puid, arg_min(shape[1], ts) AS rows FROM pred_requests GROUP BY puid),
f AS (SELECT puid, arg_min(reward, (ts, reward)) AS reward FROM feedback WHERE reward IS NOT NULL GROUP BY puid),
c AS (SELECT r.branch, sum(q.rows) AS tries, sum(floor(f.reward * q.rows)) AS successes FROM r JOIN q USING (puid) JOIN f USING (puid) GROUP BY r.branch),
b AS (SELECT CAST(i AS INT) AS branch, CAST(coalesce(c.tries, 0) AS BIGINT) AS tries, CAST(coalesce(c.successes, 0) AS BIGINT) AS successes
      FROM range(0, 3) t(i) LEFT JOIN c ON c.branch = t.i)
SELECT branch, tries, successes, (successes + 1) / (tries + 1) AS score,
       row_number() OVER (ORDER BY (successes + 1) / (tries + 1) DESC, branch) = 1 AS best FROM b

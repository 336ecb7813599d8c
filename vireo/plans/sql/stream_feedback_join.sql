-- Distinct responses joined to distinct feedback within 24 hours.
WITH r AS (SELECT DISTINCT * FROM pred_responses), f AS (SELECT DISTINCT * FROM feedback)
SELECT r.puid, r.deployment, r.unit, r.ts AS response_ts, f.ts AS feedback_ts, f.reward
FROM r JOIN f ON r.puid = f.puid AND f.ts >= r.ts AND f.ts <= r.ts + INTERVAL 24 HOUR

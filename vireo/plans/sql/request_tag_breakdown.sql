-- Leaves of the tags' JSON tree, counted by distinct requests.
WITH r AS (SELECT DISTINCT deployment, puid, tags FROM pred_requests WHERE puid IS NOT NULL),
j AS (SELECT deployment, puid, unnest(json_keys(tags)) AS tag, tags FROM r WHERE json_valid(tags) AND json_type(tags) = 'OBJECT'),
n AS (SELECT deployment, tag, tags ->> ('$."' || tag || '"') AS value, count(DISTINCT puid) AS requests FROM j GROUP BY ALL),
a AS (SELECT deployment, count(DISTINCT puid) AS everyone FROM r GROUP BY ALL)
SELECT n.deployment, n.tag, n.value, n.requests, n.requests / a.everyone AS share FROM n JOIN a ON n.deployment IS NOT DISTINCT FROM a.deployment

-- Events for active-task points equal to 1.
-- needs: clean_points
SELECT job || '.' || host || '.' || metric AS title, ts, [host, job] AS tags FROM clean_points WHERE metric = 'active_tasks' AND value = 1

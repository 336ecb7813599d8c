-- Valid plays per hour and item type.
-- needs: valid_plays
SELECT date_trunc('hour', event_ts) AS hour_ts, videotype, count(*) AS plays, count(*) FILTER (WHERE play_ms > 60000) AS impressions,
       CAST(coalesce(sum(play_ms), 0) AS BIGINT) AS total_play_ms, count(DISTINCT hid) AS devices
FROM valid_plays GROUP BY ALL

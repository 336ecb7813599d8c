-- Latest partition overall and among those with finished plays.
SELECT max(CAST(ds AS DATE)) AS max_ds, max(CASE WHEN playevent = 'end' THEN CAST(ds AS DATE) END) AS max_ds_filtered FROM play_events

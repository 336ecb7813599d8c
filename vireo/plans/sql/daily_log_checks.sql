-- Per-day presence checks.
-- needs: per_ds_counts
SELECT ds, row_count, valid_count AS valid_plays, distinct_devices,
       coalesce(row_count > 0 AND valid_count > 0 AND distinct_devices > 0, false) AS passed FROM per_ds_counts

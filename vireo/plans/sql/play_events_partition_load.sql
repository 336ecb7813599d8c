-- Rows and valid rows per stored partition after loading (reloads do not duplicate).
-- needs: per_ds_counts
SELECT ds, row_count AS n_rows, valid_count AS n_valid FROM per_ds_counts

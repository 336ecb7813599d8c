"""Jobs over the standard tables.  Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame."""

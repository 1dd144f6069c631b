"""Named jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

"""Named jobs. Each public job takes ``(spark, tables_dir)`` plus keyword parameters
with defaults, reads the tables it needs from ``tables_dir`` and returns a DataFrame."""

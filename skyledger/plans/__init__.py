"""Named jobs and reports. Each public job is a function of ``(spark, tables_dir)``."""

"""Jobs that modify the warehouse. Each takes ``(spark, source_dir)`` plus ``Workspace`` settings."""

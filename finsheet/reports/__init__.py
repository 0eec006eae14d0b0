"""Reports and data quality checks. Each takes ``(spark, source_dir)`` and the ``Workspace`` settings.

If ``warehouse_dir`` is set, they read its loaded tables; otherwise they derive the tables from the archive.
"""

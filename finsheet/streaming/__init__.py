"""Structured Streaming jobs. Each takes ``(spark, source_dir)``, a ``Pace`` and ``Workspace`` settings.

A job returns its result once all available input has been processed. Rerunning it with the same ``warehouse_dir``
resumes from where it stopped.
"""

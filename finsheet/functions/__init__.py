"""Scalar expression builders for text, cells, headers and titles.

These functions take and return Spark SQL expression strings, so they compose and work with ``selectExpr``,
``where`` and ``expr``. This lets a projection over many configured fields be passed to Spark in a single call.
"""

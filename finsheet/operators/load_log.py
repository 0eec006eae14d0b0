"""Deduplicate the load log, where retries and late arrivals can produce several entries per sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.functions.sql import aliased_columns

SHEET_KEY = ["batch_id", "sheet_label"]


def get_latest_entries(load_log: DataFrame) -> DataFrame:
    """Return the ``latest`` entry and the number of ``attempts`` for each batch and sheet."""
    aggregates = aliased_columns(
        latest="max(struct(finished_at, log_id, status, rows_loaded))",
        attempts="count(*)",
    )
    return load_log.groupBy(*SHEET_KEY).agg(*aggregates)

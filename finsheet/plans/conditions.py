"""Evaluate delete conditions to find which batch deletes which rows, without applying batches sequentially.

A condition references only some of a row's columns and a batch's min and max dates, so it is evaluated once per
company for each distinct combination of those. A row is deleted by the first later batch whose dates satisfy it.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc

from finsheet.config import BATCH_DATE_PLACEHOLDER_PATTERN, ConfigError
from finsheet.functions.sql import aliased_columns
from finsheet.operators.lookup import enable_skew_join
from finsheet.operators.ordered import before_each_row
from finsheet.operators.periods import OWNER_KEY
from finsheet.plans.tables import Table
from finsheet.session import Stage, union_all

_ROW_GROUP_KEY = ["batch_id", "written_at", "_values"]


def find_deletions(
    table: Table, rows: DataFrame, load_results: DataFrame, partition: str, stage: Stage
) -> DataFrame:
    """Return the groups of equivalent ``rows`` to delete, with their ``count``, ``partition`` and ``deleted_by``.

    ``load_results`` covers the batches that loaded at least one row into the table.
    """
    groups = (
        _with_condition_values(table, rows)
        .groupBy(*OWNER_KEY, *_ROW_GROUP_KEY, *aliased_columns(partition=partition))
        .count()
    )
    batches = load_results.selectExpr(
        *[
            *OWNER_KEY,
            "batch_id",
            "created_at AS written_at",
            "struct(created_at, batch_id) AS deleter",
        ],
        "struct(array_min(periods) AS min_date, array_max(periods) AS max_date) AS _dates",
    )
    groups = stage(groups)
    values = groups.select(*OWNER_KEY, "_values").distinct()
    dates = batches.select(*OWNER_KEY, "_dates").distinct()
    matches = _filter_by_delete_condition(
        table, enable_skew_join(values).join(enable_skew_join(dates), OWNER_KEY)
    )
    timeline = union_all([groups.join(matches, [*OWNER_KEY, "_values"]), batches])
    latest_first = [desc("written_at"), desc("batch_id"), asc_nulls_first("deleter")]
    with_next_batch = before_each_row(
        timeline, [*OWNER_KEY, "_dates"], latest_first, stage, next=("min", "deleter")
    )
    deletions = with_next_batch.filter("deleter IS NULL AND next IS NOT NULL").groupBy(
        *_ROW_GROUP_KEY, "partition", "count"
    )
    return stage(deletions.agg(*aliased_columns(deleted_by="min(next).batch_id")))


def apply_deletions(table: Table, rows: DataFrame, removed: DataFrame) -> DataFrame:
    return (
        _with_condition_values(table, rows)
        .join(removed, _ROW_GROUP_KEY, "left_anti")
        .select(*rows.columns)
    )


def _with_condition_values(table: Table, rows: DataFrame) -> DataFrame:
    tokens = re.findall(r"\w+", table.delete_condition.lower())
    referenced_columns = [
        f"`{name}`" for name in table.columns if name.lower() in tokens
    ]
    return rows.selectExpr(
        "*", f"struct({', '.join(referenced_columns) or 0}) AS _values"
    )


def _filter_by_delete_condition(table: Table, pairs: DataFrame) -> DataFrame:
    condition = BATCH_DATE_PLACEHOLDER_PATTERN.sub(r"_dates.\1", table.delete_condition)
    try:
        return pairs.select("*", "_values.*").filter(condition).select(*pairs.columns)
    except AnalysisException as error:
        raise ConfigError(
            f"{table.name}: cannot evaluate its delete condition: {error.getMessage()}"
        ) from error

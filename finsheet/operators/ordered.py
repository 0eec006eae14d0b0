"""Running aggregates over ordered groups of any size.

A window function sends an entire group to one task, and one company may account for a third of all batches. To avoid
this skew, rows are range partitioned into ordered slices. Each slice is aggregated independently and combined with one
pre-aggregated row for the preceding slices. Inputs that are small once materialized use one slice and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from finsheet.session import Stage, fits_single_task, materialize

SLICE_COLUMN = "slice_no"

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def before_each_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    stage: Stage = materialize,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add a column per ``name=(function, expression)`` that aggregates all preceding rows with the same non-null keys.

    Supported functions are ``sum`` (0 for the first row), ``max`` and ``min`` (null for the first row). To rank rows,
    sum the constant 1. To get the previous row, take the ``max`` of a struct that starts with the ordering columns.
    """
    slices, carry_in_exprs = stage(rows), dict.fromkeys(aggregates, "NULL")
    if is_single_slice := fits_single_task(slices):
        slices = slices.coalesce(1).withColumn(SLICE_COLUMN, spark_partition_id())
    else:
        slices = stage(assign_range_slices(slices, [*keys, *order]))
    window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = [
        F.expr(f"{func}({expr})").over(window).alias(name)
        for name, (func, expr) in aggregates.items()
    ]
    accumulated = slices.select("*", *running_aggs)
    if not is_single_slice:
        accumulated = accumulated.join(
            broadcast(_compute_carry_in(slices, keys, aggregates)),
            [*keys, SLICE_COLUMN],
            "left",
        )
        carry_in_exprs = {name: f"_carried_{name}" for name in aggregates}
    combined = [
        f"{_COMBINE_TEMPLATES[func].format(carry_in_exprs[name], name)} AS {name}"
        for name, (func, _) in aggregates.items()
    ]
    return accumulated.selectExpr(*[f"`{name}`" for name in rows.columns], *combined)


def assign_range_slices(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range partition the rows and add a slice id. Boundaries are sampled, so materialize the result before use."""
    return rows.repartitionByRange(*order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def _compute_carry_in(
    slices: DataFrame, keys: Sequence[str], aggregates: dict[str, tuple[str, str]]
) -> DataFrame:
    """Compute each group's aggregates over the preceding slices.

    Only a slice's first group can start in an earlier slice, so the result has at most one row per slice.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs = [
        F.expr(f"{func}({expr})").alias(name)
        for name, (func, expr) in aggregates.items()
    ]
    carry_in_exprs = {
        f"_carried_{name}": F.expr(f"{func}({name})").over(window)
        for name, (func, _) in aggregates.items()
    }
    per_slice = (
        slices.groupBy(*keys, SLICE_COLUMN).agg(*slice_aggs).withColumns(carry_in_exprs)
    )
    return per_slice.select(*keys, SLICE_COLUMN, *carry_in_exprs).dropna(
        "all", subset=list(carry_in_exprs)
    )

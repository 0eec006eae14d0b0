"""Determine the outcome of each batch in a load before any table is modified.

``load_results`` has one row per batch and load. It serves as the load report (outcome, reason, error_msg,
rows_loaded, undated_rows, bad_rows, skipped_sheets, warnings) and records for later loads which batches were
applied and which ``periods`` they claimed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from finsheet.config import Feed
from finsheet.functions.sql import (
    case_when,
    is_in,
    literal,
    literal_array,
    aliased_columns,
)
from finsheet.operators.constraints import VIOLATIONS, MISSING_KEY
from finsheet.operators.periods import WHOLE_TABLE_PERIOD
from finsheet.operators.sheets import feed_setting
from finsheet.plans.archive import LINE_NUMBER, SHEET_LINE_COUNT
from finsheet.plans.tables import Table
from finsheet.session import union_all
from finsheet.sources.partitions import company_group
from finsheet.sources.warehouse import Snapshot, collect_partition_labels
from finsheet.transforms import transform_of
from finsheet.transforms.registry import WARNING

LOAD_RESULTS = "load_results"


def results_partition(state: Snapshot) -> str:
    return f"concat(target_table, '-', {company_group(state)})"


def target_table(feeds: Sequence[Feed]) -> str:
    return feed_setting(feeds, lambda feed: literal(feed.target_table))


def earlier_results(
    state: Snapshot, batches: DataFrame, feeds: Sequence[Feed]
) -> DataFrame | None:
    """Return the stored results for the batches' target tables and company groups, or None before the first load."""
    if LOAD_RESULTS not in state:
        return None
    batch_targets = batches.selectExpr(
        "company_id", f"{target_table(feeds)} AS target_table"
    )
    return state.read(
        LOAD_RESULTS, collect_partition_labels(batch_targets, results_partition(state))
    )


def summarize_batches(rows_by_table: Iterable[tuple[DataFrame, Table]]) -> DataFrame:
    """Aggregate the row statistics that determine each batch's outcome, using a common schema for all tables."""

    def select_summary_columns(rows: DataFrame, table: Table) -> DataFrame:
        is_undated_expr = (
            f"`{table.date_column}` IS NULL" if table.date_column else "false"
        )
        sheet_expr = f"if({LINE_NUMBER} = 1, struct(sheet_idx, sheet_name, {SHEET_LINE_COUNT} AS lines), NULL)"
        select_exprs = [
            f"{sheet_expr} AS sheet",
            f"{table.period} AS period",
            f"{is_undated_expr} AS is_undated",
        ]
        return rows.selectExpr(
            "batch_id", *select_exprs, VIOLATIONS, MISSING_KEY, WARNING
        )

    agg_exprs = aliased_columns(
        sheets="sort_array(collect_list(sheet))",
        row_count=f"count_if(NOT {MISSING_KEY})",
        undated_rows="count_if(is_undated)",
        bad_rows=f"count({VIOLATIONS})",
        periods="sort_array(collect_set(period))",
        broken=f"sort_array(collect_set({VIOLATIONS}))",
        warnings=f"sort_array(collect_set({WARNING}))",
    )
    return (
        union_all(select_summary_columns(*pair) for pair in rows_by_table)
        .groupBy("batch_id")
        .agg(*agg_exprs)
    )


def build_batch_results(
    validated_batches: DataFrame,
    summaries: DataFrame,
    feeds: Sequence[Feed],
    clear: bool,
) -> DataFrame:
    """Join each batch's sheet validation result with its row summary to determine its outcome.

    ``reason`` is 'invalid' (missing sheets or headers), 'constraint' or 'no_date' (a period load with only
    undated rows). With ``clear``, a batch in 'replace' mode claims the whole table even if it has no rows.
    """
    needs_dates_filter = is_in(
        "feed", [feed.name for feed in feeds if feed.needs_dates]
    )
    clear_filter = is_in(
        "feed", [feed.name for feed in feeds if clear and feed.load_mode == "replace"]
    )
    read_error_expr = (
        "concat('not a readable workbook: ', read_error)"
        if "read_error" in validated_batches.columns
        else "NULL"
    )
    error_rules = [
        ("problem IS NOT NULL", "'invalid'", f"coalesce({read_error_expr}, problem)"),
        (
            "bad_rows > 0",
            "'constraint'",
            "concat(bad_rows, ' rows break constraints: ', array_join(broken, '; '))",
        ),
        (
            f"{needs_dates_filter} AND undated_rows = row_count",
            "'no_date'",
            "'no row has a date, so no period can be replaced'",
        ),
    ]
    side_sheets_expr = feed_setting(
        feeds, lambda feed: literal_array(transform_of(feed).side_sheets)
    )
    missing_sheet_warnings = f"transform(array_except({side_sheets_expr}, sheet_names), name -> concat('no sheet ', name))"
    periods_expr = case_when(
        [(clear_filter, f"array({WHOLE_TABLE_PERIOD})"), ("reason IS NULL", "periods")]
    )
    return (
        validated_batches.join(summaries, "batch_id", "left")
        .selectExpr(
            "*",
            f"{case_when((condition, reason) for condition, reason, _ in error_rules)} AS reason",
        )
        .selectExpr(
            "batch_id",
            "company_id",
            "feed",
            f"{target_table(feeds)} AS target_table",
            "raw_path AS source_file",
            "created_at",
            "if(reason IS NULL, 'success', 'error') AS outcome",
            "reason",
            f"{case_when((condition, message) for condition, _, message in error_rules)} AS error_msg",
            "if(reason IS NULL, coalesce(row_count, 0), 0) AS rows_loaded",
            "coalesce(undated_rows, 0) AS undated_rows",
            "coalesce(bad_rows, 0) AS bad_rows",
            "skipped_sheets",
            f"concat(coalesce(warnings, array()), {missing_sheet_warnings}) AS warnings",
            f"coalesce({periods_expr}, array()) AS periods",
            "coalesce(if(reason IS NULL, sheets, NULL), array()) AS sheets",
        )
    )

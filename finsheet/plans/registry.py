"""Maintain load metadata: load order timestamps, the load log, and sheet and batch statuses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from finsheet.config import Feed, Sheet
from finsheet.functions.sql import literal, with_sql_columns
from finsheet.operators.load_log import SHEET_KEY
from finsheet.operators.ordered import before_each_row
from finsheet.operators.sheets import case_by_feed
from finsheet.plans.uploads import INTERNAL_ID_BASE
from finsheet.plans.workspace import Workspace
from finsheet.session import run_concurrently
from finsheet.sources.partitions import BATCH_GROUP
from finsheet.sources.warehouse import Transaction

LAST_LOG_ID = "log_id:last"

_LAST_CREATED_AT = "created_at:last"
_EPOCH = datetime(1970, 1, 1)
_TICK = timedelta(microseconds=1)


def next_in_load_order(
    tx: Transaction, registry: DataFrame, not_before: datetime = _EPOCH
) -> datetime:
    """Reserve and return the earliest ``created_at`` that follows all registered batches and previous rollbacks."""
    max_created_at = registry.selectExpr("max(created_at)").first()[0] or _EPOCH
    next_created_at = max(
        not_before,
        max_created_at + _TICK,
        _EPOCH + (tx.marks.get(_LAST_CREATED_AT, 0) + 1) * _TICK,
    )
    tx.marks[_LAST_CREATED_AT] = (next_created_at - _EPOCH) // _TICK
    return next_created_at


def append_to_load_order(
    tx: Transaction, registry: DataFrame, batches: DataFrame
) -> DataFrame:
    """Stage the batches with new ``created_at`` values at the end of the load order, preserving their relative order."""
    start_time = next_in_load_order(tx, registry)
    ranked_batches = before_each_row(
        batches, [], ["created_at", "batch_id"], tx.stage, earlier=("sum", "1")
    )
    updated_batches = with_sql_columns(
        ranked_batches,
        created_at=f"{literal(start_time)} + earlier * INTERVAL 1 MICROSECOND",
    )
    updated_batches = tx.stage(updated_batches.drop("earlier"))
    tx.marks[_LAST_CREATED_AT] += updated_batches.count()
    return updated_batches


def explode_results_by_sheet(results: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Explode batch results into one row per configured sheet. Single-sheet feeds use the batch's total row count."""

    def row_count_expr(feed: Feed, sheet: Sheet) -> str:
        if len(feed.sheets) == 1:
            return "rows_loaded"
        sheet_filter = (
            f"s.sheet_name = {literal(sheet.label)}"
            if sheet.index is None
            else f"s.sheet_idx = {sheet.index}"
        )
        return f"coalesce(get(filter(sheets, s -> {sheet_filter}), 0).lines, 0)"

    def row_count_map_expr(feed: Feed) -> str:
        return f"map({', '.join(f'{literal(sheet.label)}, {row_count_expr(feed, sheet)}' for sheet in feed.sheets)})"

    passthrough_columns = [name for name in results.columns if name != "rows_loaded"]
    return results.selectExpr(
        *passthrough_columns,
        f"explode({case_by_feed(feeds, row_count_map_expr)}) AS (sheet_label, rows_loaded)",
    )


def record_loads(
    tx: Transaction,
    work: Workspace,
    results: DataFrame,
    with_batch_statuses: bool = True,
) -> None:
    """Write the log entries, sheet statuses and, optionally, batch statuses for the given batch results."""
    status_expr = "if(outcome = 'success', 'loaded', 'failed') AS status"
    updated_at_expr = f"{literal(tx.now)} AS updated_at"
    sheet_statuses = explode_results_by_sheet(results, work.config.feeds).selectExpr(
        "batch_id",
        "sheet_label",
        status_expr,
        "try_cast(rows_loaded AS int) AS rows_loaded",
        updated_at_expr,
    )
    steps = [
        partial(append_to_log, tx, work, results),
        partial(set_sheet_statuses, tx, sheet_statuses),
    ]
    if with_batch_statuses:
        steps.append(
            partial(
                set_batch_statuses,
                tx,
                work,
                results.selectExpr("batch_id", status_expr, updated_at_expr),
            )
        )
    run_concurrently(tx.spark, steps)


def append_to_log(tx: Transaction, work: Workspace, results: DataFrame) -> None:
    """Append one ``load_log`` entry per batch and sheet, continuing the ``log_id`` sequence."""
    tx.marks.setdefault(LAST_LOG_ID, INTERNAL_ID_BASE)
    passthrough_columns = [
        "batch_id",
        "company_id",
        "feed",
        "sheet_label",
        "target_table",
    ]
    entries = explode_results_by_sheet(results, work.config.feeds).select(
        *passthrough_columns, "rows_loaded", "outcome", "error_msg"
    )
    numbered_entries = before_each_row(
        entries, [], ["batch_id", "sheet_label"], tx.stage, entries_before=("sum", "1")
    )
    written_entries = tx.write(
        "load_log",
        numbered_entries.selectExpr(
            f"{tx.marks[LAST_LOG_ID]} + entries_before + 1 AS log_id",
            *passthrough_columns,
            "try_cast(rows_loaded AS int) AS rows_loaded",
            "outcome AS status",
            "error_msg",
            f"{literal(tx.now)} AS started_at",
            f"{literal(tx.clock())} AS finished_at",
        ),
    )
    tx.marks[LAST_LOG_ID] += written_entries.count()


def set_sheet_statuses(tx: Transaction, statuses: DataFrame) -> None:
    tx.upsert("batch_sheets", statuses, SHEET_KEY, BATCH_GROUP)


def set_batch_statuses(tx: Transaction, work: Workspace, statuses: DataFrame) -> None:
    """Update ``status`` and ``updated_at`` in the batch registry, upserting only the affected rows."""
    updates = statuses.selectExpr(
        "batch_id", "status AS new_status", "updated_at AS changed_at"
    )
    updated_batches = work.control("batch_registry", tx).join(updates, "batch_id")
    updated_batches = with_sql_columns(
        updated_batches,
        status="new_status",
        updated_at="greatest(changed_at, updated_at)",
    )
    tx.upsert(
        "batch_registry",
        updated_batches.drop("new_status", "changed_at"),
        ["batch_id"],
        BATCH_GROUP,
    )

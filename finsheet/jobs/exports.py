"""Compute date windows for incremental accounting system exports from each company's bookmark."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.cells import read_as
from finsheet.functions.money import money
from finsheet.functions.sql import aliased_columns
from finsheet.operators.ordered import before_each_row
from finsheet.plans.workspace import Workspace
from finsheet.session import Stage, run_concurrently, materialize, union_all
from finsheet.sources.partitions import company_group
from finsheet.sources.warehouse import Transaction

WINDOWS_TABLE = "export_windows"
BOOKMARKS_TABLE = "export_bookmarks"

_REQUEST_ORDER_COLUMNS = ["requested_at", "export_id"]


def assign_date_windows(
    requests: DataFrame, bookmarks: DataFrame | None = None, stage: Stage = materialize
) -> DataFrame:
    """Compute from_date, to_date, accepted and bookmark_after for each request, resuming from stored ``bookmarks``.

    Bookmarks can be computed without iterating over requests. An accepted manual request overwrites the bookmark.
    A bookmark request, accepted or not, sets it to the later of its current value and the day after the request.
    The bookmark before any request therefore depends only on the last accepted manual request and the last
    bookmark request.
    """
    requests = requests.selectExpr(
        *["company_id", *_REQUEST_ORDER_COLUMNS, "use_bookmark"],
        f"{read_as('from_text', 'date')} AS typed_from",
        f"if(use_bookmark, date(requested_at), {read_as('to_text', 'date')}) AS to_date",
    ).selectExpr(
        "*",
        "if(NOT use_bookmark AND typed_from <= to_date, to_date + 1, NULL) AS sets_to",
    )
    if bookmarks is not None:
        # A stored bookmark has a null requested_at, so it sorts before all of its company's requests.
        requests = union_all(
            [requests, bookmarks.selectExpr("company_id", "bookmark AS sets_to")]
        )
    history = before_each_row(
        requests,
        ["company_id"],
        _REQUEST_ORDER_COLUMNS,
        stage,
        last_set=(
            "max",
            "if(sets_to IS NULL, NULL, struct(requested_at, export_id, sets_to AS day))",
        ),
        last_moved=(
            "max",
            "if(use_bookmark, struct(requested_at, export_id, to_date + 1 AS day), NULL)",
        ),
    )
    bookmark_expr = "if(last_set > last_moved, last_set.day, greatest(last_set.day, last_moved.day))"
    return (
        history.filter("export_id IS NOT NULL")
        .selectExpr(
            "*",
            f"if(use_bookmark, coalesce({bookmark_expr}, trunc(to_date, 'YEAR')), typed_from) AS from_date",
        )
        .selectExpr(
            *["export_id", "company_id", "from_date", "to_date"],
            "coalesce(from_date <= to_date, false) AS accepted",
            f"if(from_date <= to_date, to_date + 1, {bookmark_expr}) AS bookmark_after",
            "requested_at",
        )
    )


def export_windows(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Compute date windows for unprocessed requests, upsert the bookmarks, and return all windows."""
    workspace = Workspace(spark, source_dir, **settings)
    with workspace.warehouse.transaction() as tx:
        _store_bookmarks(tx, _add_new_windows(tx, workspace))
        return tx.read(WINDOWS_TABLE).drop("requested_at")


def bookmark_extract(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Copy the ledger lines in all accepted windows to ``extracted_lines`` and return each window's totals.

    Each line is copied only once, even if windows overlap. Bookmarks are updated only when the lines are written.
    """
    workspace = Workspace(spark, source_dir, **settings)
    ledger = workspace.input("stored_ledger").filter("posting_date IS NOT NULL")
    with workspace.warehouse.transaction() as tx:
        new_windows = _add_new_windows(tx, workspace)
        windows = tx.read(WINDOWS_TABLE).filter("accepted")
        lines = ledger
        if "extract_totals" in tx:
            windows = windows.join(tx.read("extract_totals"), "export_id", "left_anti")
            lines = lines.join(tx.read("extracted_lines"), "row_key", "left_anti")
        daily_totals = tx.stage(_build_daily_running_totals(ledger, windows))
        lines = lines.join(
            daily_totals.filter("is_covered"),
            ["company_id", "posting_date"],
            "left_semi",
        )
        write_tasks = [
            partial(tx.save, "extracted_lines", lines.select(*ledger.columns)),
            partial(
                tx.save, "extract_totals", _compute_window_totals(windows, daily_totals)
            ),
        ]
        run_concurrently(spark, write_tasks)
        _store_bookmarks(tx, new_windows)
        return tx.read("extract_totals")


def export_coverage_gaps(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the uncovered date ranges between each company's accepted windows."""
    windows = assign_date_windows(
        Workspace(spark, source_dir, **settings).input("export_requests")
    ).filter("accepted")
    preceding_rows_spec = "PARTITION BY company_id ORDER BY from_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        windows.groupBy("company_id", "from_date")
        .agg(*aliased_columns(to_date="max(to_date)"))
        .selectExpr(
            "company_id",
            f"max(to_date) OVER ({preceding_rows_spec}) + 1 AS gap_from",
            "from_date - 1 AS gap_to",
        )
        .filter("gap_from <= gap_to")
        .selectExpr("*", "datediff(gap_to, gap_from) + 1 AS gap_days")
    )


def _add_new_windows(tx: Transaction, workspace: Workspace) -> DataFrame:
    requests = workspace.input("export_requests")
    bookmarks = None
    if WINDOWS_TABLE in tx:
        requests = requests.join(tx.read(WINDOWS_TABLE), "export_id", "left_anti")
        bookmarks = tx.read(BOOKMARKS_TABLE)
    return tx.write(WINDOWS_TABLE, assign_date_windows(requests, bookmarks, tx.stage))


def _store_bookmarks(tx: Transaction, windows: DataFrame) -> None:
    latest_bookmark_agg = aliased_columns(
        bookmark="max(struct(requested_at, export_id, bookmark_after)).bookmark_after"
    )
    bookmarks = (
        windows.groupBy("company_id")
        .agg(*latest_bookmark_agg)
        .filter("bookmark IS NOT NULL")
    )
    tx.upsert(BOOKMARKS_TABLE, bookmarks, ["company_id"], company_group(tx))


def _build_daily_running_totals(ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """Return daily totals, running totals and a coverage flag per company and date with lines or a window boundary.

    A window's totals can then be computed from two rows, which avoids a range join between lines and windows.
    """
    boundaries_expr = (
        "stack(2, from_date, 1, 0, to_date, 0, 1) AS (posting_date, opened, closed)"
    )
    line_exprs = [
        "posting_date",
        "1 AS lines",
        "debit_amount AS debit",
        "credit_amount AS credit",
    ]
    events = union_all(
        [
            ledger.selectExpr("company_id", *line_exprs),
            windows.selectExpr("company_id", boundaries_expr),
        ]
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("lines", "debit", "credit", "opened", "closed")
    }
    cumulative_spec = "OVER (PARTITION BY company_id ORDER BY posting_date)"
    return (
        events.groupBy("company_id", "posting_date")
        .agg(*aliased_columns(**sum_exprs))
        .selectExpr(
            "*",
            *[
                f"sum({name}) {cumulative_spec} AS {name}_so_far"
                for name in ("lines", "debit", "credit")
            ],
            f"sum(opened - closed) {cumulative_spec} + closed > 0 AS is_covered",
        )
    )


def _compute_window_totals(windows: DataFrame, daily_totals: DataFrame) -> DataFrame:
    opening_total_exprs = [
        f"{name}_so_far - {name} AS {name}_before"
        for name in ("lines", "debit", "credit")
    ]
    opening_totals = daily_totals.filter("opened > 0").selectExpr(
        "company_id", "posting_date AS from_date", *opening_total_exprs
    )
    closing_totals = daily_totals.filter("closed > 0").withColumnRenamed(
        "posting_date", "to_date"
    )
    return (
        windows.join(opening_totals, ["company_id", "from_date"])
        .join(closing_totals, ["company_id", "to_date"])
        .selectExpr(
            *["export_id", "company_id", "from_date", "to_date"],
            "lines_so_far - lines_before AS line_count",
            f"{money('debit_so_far - debit_before')} AS debit_total",
            f"{money('credit_so_far - credit_before')} AS credit_total",
        )
    )

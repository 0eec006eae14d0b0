"""Assign retained periods and surrogate key ranges to the batches of a load.

Operates on one row per batch, across all tables in the load at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from finsheet.functions.sql import case_when, is_in, literal, aliased_columns
from finsheet.operators.lookup import enable_skew_join
from finsheet.operators.ordered import before_each_row
from finsheet.operators.periods import (
    OWNER_KEY,
    collect_retained_periods,
    resolve_period_owners,
)
from finsheet.plans.tables import Table
from finsheet.session import run_concurrently, union_all
from finsheet.sources.warehouse import Snapshot, Transaction

LOAD_ORDER = ["created_at", "batch_id"]
KEYS_USED_EXPR = "aggregate(sheets, 0L, (used, sheet) -> used + sheet.lines)"
IMPORTED_YEARS = "imported_years"

_KEY_SEQUENCE_COLUMNS = ["target_table", "key_owner"]


def key_counter_name(table: Table) -> str:
    """Return the name of the mark that counts a table's keys. It holds the last shared key and is removed on restart."""
    return f"row_key:{table.name}"


def assign_periods_and_keys(
    tx: Transaction,
    tables: Sequence[Table],
    results: DataFrame,
    previous_results: DataFrame | None,
) -> DataFrame:
    """Add each batch's retained periods (``kept``) and the key preceding its first row (``last_key``) to ``results``.

    ``previous_results`` come from previous loads, whose batches may still sort later in load order.
    """
    shared_key_filter = _target_table_filter(
        [table.name for table in tables if table.surrogate_key == "shared"]
    )
    results = results.selectExpr(
        "*", f"if({shared_key_filter}, 0, company_id) AS key_owner"
    )
    results = before_each_row(
        results,
        _KEY_SEQUENCE_COLUMNS,
        LOAD_ORDER,
        tx.stage,
        rows_before=("sum", KEYS_USED_EXPR),
    )
    assignments = _with_last_key(tx, tables, results, previous_results)
    range_tables = [table.name for table in tables if table.load_mode == "range"]
    period_tables = [
        table.name for table in tables if table.load_mode in ("replace", "day", "month")
    ]
    period_owners = []
    if period_tables:
        period_owners.append(
            resolve_period_owners(
                _get_period_claims(results, previous_results, period_tables),
                by_range=False,
            )
        )
    if range_tables:
        imported_years = (
            tx.read(IMPORTED_YEARS).filter(_target_table_filter(range_tables))
            if IMPORTED_YEARS in tx
            else None
        )
        period_owners.append(
            resolve_period_owners(
                _get_period_claims(results, previous_results, range_tables),
                by_range=True,
                occupied_years=imported_years,
            )
        )
    if period_owners:
        assignments = assignments.join(
            collect_retained_periods(union_all(period_owners).filter("is_new")).drop(
                "company_id"
            ),
            "batch_id",
            "left",
        )
    return (
        assignments
        if period_owners
        else assignments.selectExpr("*", "CAST(NULL AS array<date>) AS kept")
    )


def import_table(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Initialize a table from external rows, preserving their ``row_key``. No-op if the table already exists.

    The rows are attributed to the table's first feed and treated as older than any batch.
    """
    if table.name in tx:
        return
    rows = rows.selectExpr("*", f"{literal(table.feeds[0].name)} AS feed")
    years = rows.selectExpr(
        f"{literal(table.name)} AS target_table",
        *OWNER_KEY,
        f"year({table.period}) AS year",
    )
    max_key_row, *_ = run_concurrently(
        tx.spark,
        [
            rows.selectExpr("coalesce(max(row_key), 0)").first,
            partial(
                tx.save,
                table.name,
                rows,
                table.partition(tx),
                sort_by=["company_id", "row_key"],
            ),
            partial(
                tx.save, IMPORTED_YEARS, years.filter("year IS NOT NULL").distinct()
            ),
        ],
    )
    tx.marks[key_counter_name(table)] = max_key_row[0]


def _with_last_key(
    state: Snapshot,
    tables: Sequence[Table],
    results: DataFrame,
    previous_results: DataFrame | None,
) -> DataFrame:
    """Add the ``last_key`` offset. Keys are sequential in load order, so a running total of batch row counts suffices."""
    used_keys_expr = "0"
    if previous_results is not None:
        keys_per_company = previous_results.groupBy("target_table", "company_id").agg(
            *aliased_columns(used=f"sum({KEYS_USED_EXPR})")
        )
        results = results.join(
            enable_skew_join(keys_per_company), ["target_table", "company_id"], "left"
        )
        used_keys_expr = "coalesce(used, 0)"
    shared_key_tables = [table for table in tables if table.surrogate_key == "shared"]
    offset_expr = case_when(
        [
            (
                _target_table_filter([table.name]),
                f"{state.marks.get(key_counter_name(table), 0)}L",
            )
            for table in shared_key_tables
        ],
        used_keys_expr,
    )
    return results.selectExpr("*", f"{offset_expr} + rows_before AS last_key")


def _get_period_claims(
    results: DataFrame, previous_results: DataFrame | None, table_names: list[str]
) -> DataFrame:
    """Return new batches that claim periods, plus previously loaded batches whose periods may overlap them."""
    claim_filter = f"{_target_table_filter(table_names)} AND size(periods) > 0"
    new_claims = results.filter(claim_filter).selectExpr("*", "true AS is_new")
    if previous_results is None:
        return new_claims
    join_keys = ["target_table", *OWNER_KEY]
    date_bounds = aliased_columns(
        first_day="min(array_min(periods))", last_day="max(array_max(periods))"
    )
    previous_claims = previous_results.filter(claim_filter).join(
        enable_skew_join(new_claims.groupBy(*join_keys).agg(*date_bounds)), join_keys
    )
    previous_claims = previous_claims.filter(
        "array_min(periods) <= last_day AND array_max(periods) >= first_day"
    )
    return union_all([new_claims, previous_claims.selectExpr("*", "false AS is_new")])


def _target_table_filter(table_names: list[str]) -> str:
    return is_in("target_table", table_names)

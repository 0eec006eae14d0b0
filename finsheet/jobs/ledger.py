"""Ledger jobs outside the star schema: incremental loads into an existing ledger, and loads with constraint checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Feed
from finsheet.functions.sql import literal, aliased_columns
from finsheet.plans.placement import import_table
from finsheet.plans.results import LOAD_RESULTS
from finsheet.plans.tables import target_tables
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all
from finsheet.sources.warehouse import Transaction

_IS_IMPORTED = "source_file IS NULL"


def ledger_period_merge(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Merge the ledger exports into a copy of ``stored_ledger``, overwriting each export's date range.

    The ``merged_ledger`` schema is extended with any columns missing from the stored rows. Retained rows keep
    their key and load time. Deleted and inserted row counts per company are written to ``ledger_merge_counts``.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feed = replace(workspace.config.feed("fact_cashflow"), target_table="merged_ledger")
    with workspace.warehouse.transaction() as tx:
        ledger_before, ledger_after = _load_onto_stored_ledger(tx, workspace, feed)
        tx.save(
            "ledger_merge_counts",
            _compute_merge_counts(ledger_before, ledger_after, literal(tx.now)),
        )
    return ledger_after.selectExpr(
        f"if({_IS_IMPORTED}, 'stored', 'new') AS origin",
        "company_id",
        "batch_id",
        f"if({_IS_IMPORTED}, row_key, NULL) AS stored_key",
        *"sheet_idx id account_no posting_date voucher_date voucher_no".split(),
        *"debit_amount credit_amount debit_balance".split(),
    )


def append_with_surrogate_ids(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Append the ledger exports to a copy of ``stored_ledger``, and return the appended rows.

    Surrogate keys in ``appended_ledger`` continue from the maximum existing key, in load order and without gaps.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feed = replace(
        workspace.config.feed("fact_cashflow"),
        target_table="appended_ledger",
        load_mode="append",
    )
    with workspace.warehouse.transaction() as tx:
        _, ledger = _load_onto_stored_ledger(tx, workspace, feed)
    columns = (
        "row_key company_id batch_id sheet_idx id posting_date voucher_no source_file"
    )
    return ledger.filter(f"NOT {_IS_IMPORTED}").select(*columns.split())


def atomic_checked_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load payables into ``checked_accounts_payable``, enforcing non-null posting dates and length constraints.

    A batch with any bad row fails atomically and deletes nothing. Constraint violations are logged in
    ``load_results``, and bad rows are quarantined in ``checked_accounts_payable_rejected_rows``. Returns the
    results of all batches not marked 'invalid'.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feed = workspace.config.feed("fact_accounts_payable")
    fields = tuple(
        replace(field, nullable=field.target_column != "posting_date")
        for field in feed.fields
    )
    feed = replace(
        feed, target_table="checked_accounts_payable", fields=fields, check_lengths=True
    )
    snapshot = workspace.with_feed(feed).load([feed.name])
    return (
        snapshot.read(LOAD_RESULTS)
        .filter(
            f"target_table = {literal(feed.target_table)} AND reason IS DISTINCT FROM 'invalid'"
        )
        .join(
            snapshot.read(feed.target_table).groupBy("batch_id").count(),
            "batch_id",
            "left",
        )
        .selectExpr(
            "batch_id",
            "company_id",
            "outcome",
            "bad_rows",
            "rows_loaded",
            "coalesce(count, 0) AS rows_left",
        )
    )


def _load_onto_stored_ledger(
    tx: Transaction, workspace: Workspace, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Seed the target table from ``stored_ledger``, load the feed, and return the table before and after the load."""
    workspace = workspace.with_feed(replace(feed, surrogate_key="shared"))
    import_table(
        tx,
        target_tables(workspace.config)[feed.target_table],
        workspace.input("stored_ledger"),
    )
    ledger_before = tx.read(feed.target_table)
    workspace.load_within(tx, [feed.name])
    return ledger_before, tx.read(feed.target_table)


def _compute_merge_counts(
    ledger_before: DataFrame, ledger_after: DataFrame, merged_at_expr: str
) -> DataFrame:
    is_new = f"NOT {_IS_IMPORTED} AND loaded_at = {merged_at_expr}"
    row_states = [
        ledger_before.selectExpr("company_id", "'before' AS state"),
        ledger_after.selectExpr("company_id", f"if({is_new}, 'new', 'kept') AS state"),
    ]
    aggregations = aliased_columns(
        merged_at=merged_at_expr,
        rows_deleted="count_if(state = 'before') - count_if(state = 'kept')",
        rows_inserted="count_if(state = 'new')",
    )
    return union_all(row_states).groupBy("company_id").agg(*aggregations)

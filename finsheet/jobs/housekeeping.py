"""Warehouse maintenance jobs: table creation, compaction, status sync from the load log, and retention."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Config
from finsheet.functions.sql import case_when, literal, aliased_columns
from finsheet.operators.load_log import SHEET_KEY, get_latest_entries
from finsheet.plans.registry import set_batch_statuses, set_sheet_statuses
from finsheet.plans.retention import DEFAULT_RETAINED_BATCHES, purge_old_batches
from finsheet.plans.tables import target_tables
from finsheet.plans.workspace import Workspace
from finsheet.session import run_concurrently


def generate_table_ddl(config: Config) -> dict[str, str]:
    """Return the CREATE TABLE statement for each target table without executing it."""
    return {name: table.definition() for name, table in target_tables(config).items()}


def create_tables(work: Workspace) -> None:
    """Create missing target tables and add missing columns to existing ones."""
    tables = target_tables(work.config)
    with work.warehouse.transaction() as tx:
        for name, table in tables.items():
            tx.declare(name, table.schema())


def compact_tables(work: Workspace, max_folders: int = 16) -> None:
    """Compact partitions with too many folders, merging log and archive appends and applying status updates."""
    with work.warehouse.transaction() as tx:
        run_concurrently(
            work.spark,
            [partial(tx.compact, table, max_folders) for table in tx.tables()],
        )


def setup_warehouse_tables(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Create all tables and return the target columns mapped by the ``feed_sheets`` and ``feed_fields`` tables."""
    work = Workspace(spark, source_dir, **settings)
    create_tables(work)
    field_by_dtype = {
        field.dtype: field for feed in work.config.feeds for field in feed.fields
    }
    column_type = case_when(
        (f"dtype = {literal(dtype)}", literal(field.column_type))
        for dtype, field in field_by_dtype.items()
    )
    max_length = case_when(
        (f"dtype = {literal(dtype)}", literal(field.max_length))
        for dtype, field in field_by_dtype.items()
    )
    return (
        work.input("feed_fields")
        .join(work.input("feed_sheets"), "feed")
        .groupBy("target_table", "target_column")
        .agg(*aliased_columns(first="min(struct(field_no, dtype, load_mode))"))
        .select("*", "first.*")
        .selectExpr(
            "target_table",
            "target_column",
            "row_number() OVER (PARTITION BY target_table ORDER BY field_no) AS column_no",
            f"string({column_type}) AS column_type",
            f"int({max_length}) AS max_length",
            "load_mode",
        )
    )


def sheet_status_upsert(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Upsert each sheet's latest logged status into ``batch_sheets`` and roll it up into the batch registry.

    Returns the sheet statuses of all registered batches, each labelled 'inserted', 'updated' or 'kept'.
    """
    work = Workspace(spark, source_dir, **settings)
    change_kind_expr = case_when(
        [
            ("updated_at IS NULL", "'inserted'"),
            ("latest.finished_at > updated_at", "'updated'"),
        ],
        "'kept'",
    )
    update_exprs = {
        "status": "if(latest.status = 'success', 'loaded', 'failed')",
        "rows_loaded": "latest.rows_loaded",
        "updated_at": "latest.finished_at",
    }
    with work.warehouse.transaction() as tx:
        merged = (
            work.control("batch_sheets", tx)
            .join(get_latest_entries(work.control("load_log", tx)), SHEET_KEY, "full")
            .join(work.control("batch_registry", tx), "batch_id", "left_semi")
            .selectExpr("*", f"{change_kind_expr} AS change_kind")
            .selectExpr(
                *SHEET_KEY,
                *[
                    f"if(change_kind = 'kept', {name}, {expr}) AS {name}"
                    for name, expr in update_exprs.items()
                ],
                "change_kind",
            )
            .selectExpr(
                "*",
                "if(max(status = 'failed') OVER (PARTITION BY batch_id), 'failed', 'loaded') batch_status",
            )
        )
        merged = tx.overwrite("last_status_sync", merged)
        changes = merged.filter("change_kind != 'kept'").select(
            *SHEET_KEY, *update_exprs
        )
        batches = merged.groupBy(
            "batch_id", *aliased_columns(status="batch_status")
        ).agg(*aliased_columns(updated_at="max(updated_at)"))
        write_tasks = [
            partial(set_sheet_statuses, tx, changes),
            partial(set_batch_statuses, tx, work, batches),
        ]
        run_concurrently(spark, write_tasks)
    return merged


def retention_purge(
    spark: SparkSession,
    source_dir: str,
    keep: int = DEFAULT_RETAINED_BATCHES,
    **settings,
) -> DataFrame:
    """Retain the latest ``keep`` batches per company and feed, and purge the rest from the control tables.

    Loaded rows are not deleted. Archive paths that no retained batch references are added to ``paths_to_delete``
    for the storage owner to clean up; workbooks in the warehouse's own archive tables are deleted directly.
    Returns every batch with its retention status.
    """
    work = Workspace(spark, source_dir, **settings)
    with work.warehouse.transaction() as tx:
        return purge_old_batches(tx, work, keep).drop("file_md5")

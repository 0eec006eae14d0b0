"""Batch retention: keep only the most recent batches for each company and feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from finsheet.functions.sql import aliased_columns
from finsheet.operators.load_log import SHEET_KEY
from finsheet.operators.lookup import Lookup
from finsheet.operators.ordered import before_each_row
from finsheet.operators.periods import OWNER_KEY
from finsheet.plans.uploads import ARCHIVED_FILES, ARCHIVED_ROWS
from finsheet.plans.workspace import PURGED_BATCHES, Workspace
from finsheet.session import run_concurrently
from finsheet.sources.partitions import BATCH_GROUP, FEED_AND_UPLOAD_MONTH
from finsheet.sources.warehouse import Transaction

DEFAULT_RETAINED_BATCHES = 12


def purge_old_batches(
    tx: Transaction, work: Workspace, keep: int, after: DataFrame | None = None
) -> DataFrame:
    """Purge all but the latest ``keep`` batches per company and feed, and return every batch with its purge status.

    If ``after`` is given, only the company and feed pairs that received those new batches are purged.
    Batches are deleted from the registry, the sheet statuses and the internal archive. Loaded rows, the load log
    and the landing file history are retained, so a purged file is not uploaded again.
    """
    if keep < 1:
        raise ValueError("at least the newest batch must be kept")
    registry = work.control("batch_registry", tx)
    sheets = work.control("batch_sheets", tx)
    batches = registry.selectExpr("*", "true AS trims")
    if after is not None:
        batches = registry.join(
            after.selectExpr("batch_id", "true AS trims"), "batch_id", "left"
        )
    newest_first = [desc("created_at"), desc("batch_id")]
    ranked_batches = before_each_row(
        batches,
        OWNER_KEY,
        newest_first,
        tx.stage,
        newer=("sum", "1"),
        is_trimmed=("max", "trims"),
    )
    retention_exprs = [
        "int(newer + 1) AS version_no",
        f"newer >= {keep} AND is_trimmed IS TRUE AS purged",
    ]
    ranked_batches = tx.stage(
        ranked_batches.selectExpr(*registry.columns, *retention_exprs)
    )
    purged_batches = ranked_batches.filter("purged")
    unreferenced_paths = (
        ranked_batches.groupBy("raw_path")
        .agg(*aliased_columns(is_free="min(purged)"))
        .filter("is_free")
        .select("raw_path")
    )

    def write_purge_report() -> DataFrame:
        paths_to_delete = Lookup(
            tx.write("paths_to_delete", unreferenced_paths), "raw_path"
        )
        report = paths_to_delete.attach(
            ranked_batches, "raw_path", ["batch_id"], is_free="true"
        ).selectExpr(
            *["batch_id", *OWNER_KEY, "raw_path", "file_md5", "version_no", "purged"],
            "is_free IS NOT NULL AS delete_file",
        )
        return tx.overwrite("last_purge", report)

    def exclude_batches(rows: DataFrame, excluded_batches: DataFrame) -> DataFrame:
        return rows.join(excluded_batches, "batch_id", "left_anti")

    # A full purge also writes the retained batches. A post-upload purge writes only the deletions.
    changed_batches = (ranked_batches if after is None else purged_batches).drop(
        "version_no"
    )
    changed_sheets = sheets.join(
        changed_batches.select("batch_id", "purged"), "batch_id"
    )
    steps = [
        write_purge_report,
        partial(tx.save, PURGED_BATCHES, purged_batches.select("batch_id")),
        partial(
            tx.upsert,
            "batch_registry",
            changed_batches,
            ["batch_id"],
            BATCH_GROUP,
            removed="purged",
        ),
        partial(
            tx.upsert,
            "batch_sheets",
            changed_sheets,
            SHEET_KEY,
            BATCH_GROUP,
            removed="purged",
        ),
    ]
    archive_tables = [name for name in (ARCHIVED_FILES, ARCHIVED_ROWS) if name in tx]
    steps += [
        partial(tx.merge, name, purged_batches, FEED_AND_UPLOAD_MONTH, exclude_batches)
        for name in archive_tables
    ]
    return run_concurrently(tx.spark, steps)[0]

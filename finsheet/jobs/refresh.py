"""Routine ingestion jobs: upload changed landing files, load pending batches, or both."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Feed
from finsheet.functions.sql import case_when, literal, aliased_columns
from finsheet.operators.lookup import enable_skew_join
from finsheet.operators.periods import OWNER_KEY
from finsheet.operators.requests import chosen_feeds
from finsheet.plans.intake import (
    FILE_OUTCOME,
    UPLOAD_KEY,
    detect_changes,
    hash_files,
    load_pending,
    load_uploads,
    get_pending_uploads,
    register_uploads,
    with_predecessors,
)
from finsheet.plans.registry import explode_results_by_sheet
from finsheet.plans.results import target_table
from finsheet.plans.retention import DEFAULT_RETAINED_BATCHES, purge_old_batches
from finsheet.plans.uploads import ARCHIVED_FILES
from finsheet.plans.workspace import Workspace
from finsheet.sources.landing import FILE_VERSION_KEY, explode_by_feed
from finsheet.sources.warehouse import Transaction
from finsheet.sources.workbooks import decode

REFRESH_OUTCOMES = ("success", "skipped", "failed", "uploaded")


def upload_changed_files(
    spark: SparkSession,
    source_dir: str,
    feeds: Iterable[str] | None = None,
    force: bool = False,
    file_date: date | None = None,
    **settings,
) -> DataFrame:
    """Archive and register the latest version of each landing file whose content differs from its feed's last batch.

    Returns one row per file and feed with its hash and ``change_kind``. ``force`` also uploads unchanged files,
    unless they already have a pending batch.
    """
    workspace = Workspace(spark, source_dir, **settings)
    with workspace.warehouse.transaction() as tx:
        files, _ = _upload_changes(
            tx, workspace, workspace.config.choose(feeds), force, file_date
        )
    return files.drop("modified_at", "is_uploaded")


def upload_with_retention(
    spark: SparkSession,
    source_dir: str,
    feeds: Iterable[str] | None = None,
    keep: int = DEFAULT_RETAINED_BATCHES,
    **settings,
) -> DataFrame:
    """Upload changed files and, in the same commit, retain only the latest ``keep`` batches of each updated feed.

    Returns every batch with its retention status. Existing batches are identified by ID and archive path, and
    new batches by landing path.
    """
    workspace = Workspace(spark, source_dir, **settings)
    with workspace.warehouse.transaction() as tx:
        _, batches = _upload_changes(tx, workspace, workspace.config.choose(feeds))
        retention_results = purge_old_batches(tx, workspace, keep, after=batches).join(
            batches.select("batch_id", "file_path"), "batch_id", "left"
        )
        report = retention_results.selectExpr(
            *[*OWNER_KEY, "version_no"],
            "if(file_path IS NULL, batch_id, NULL) AS old_batch_id",
            "coalesce(file_path, raw_path) AS source_path",
            *["file_md5", "purged", "delete_file"],
        )
        return tx.overwrite("last_trimming_upload", report)


def scheduled_refresh(
    spark: SparkSession,
    source_dir: str,
    feeds: Iterable[str] | None = None,
    force: bool = False,
    skip_load: bool = False,
    file_date: date | None = None,
    keep: int | None = None,
    **settings,
) -> DataFrame:
    """Upload and load changed landing files. ``feeds`` accepts feed names or report group names.

    Returns each file and feed as 'skipped', 'success' or 'failed' ('uploaded' with ``skip_load``), and appends the
    run's totals to ``refresh_summary``. Upload and load commit separately; batches left pending by an interrupted
    run are loaded by the next one. If ``keep`` is set, each feed with a new batch retains only that many batches
    after the load.
    """
    workspace = Workspace(spark, source_dir, **settings)
    selected_feeds = workspace.config.choose(feeds)
    with workspace.warehouse.transaction() as tx:
        files, _ = _upload_changes(tx, workspace, selected_feeds, force, file_date)
    with workspace.warehouse.transaction() as tx:
        batches = get_pending_uploads(tx, selected_feeds)
        if skip_load or batches.isEmpty():
            files = files.selectExpr(
                "*", "string(NULL) AS outcome", "0L AS rows_loaded"
            )
        else:
            results = load_uploads(tx, workspace, selected_feeds, batches).select(
                "batch_id", "outcome", "rows_loaded"
            )
            results_by_upload = batches.join(results, "batch_id").groupBy(*UPLOAD_KEY)
            latest_results = results_by_upload.agg(
                *aliased_columns(last="max(struct(batch_id, outcome, rows_loaded))")
            ).select(*UPLOAD_KEY, "last.*")
            files = files.join(latest_results, UPLOAD_KEY, "left")
        if keep is not None and not batches.isEmpty():
            purge_old_batches(tx, workspace, keep, after=batches)
        outcome_expr = case_when(
            [("outcome IS NOT NULL", FILE_OUTCOME), ("is_uploaded", "'uploaded'")],
            "'skipped'",
        )
        report = files.selectExpr(
            *["file_path", "feed", "company_id"],
            f"{target_table(selected_feeds)} AS target_table",
            f"{outcome_expr} AS outcome",
            "coalesce(rows_loaded, 0) AS rows_loaded",
        )
        report = tx.overwrite("last_refresh", report)
        count_exprs = {
            f"{outcome}_count": f"count_if(outcome = '{outcome}')"
            for outcome in REFRESH_OUTCOMES
        }
        aggregations = aliased_columns(
            run_at=literal(tx.now),
            **count_exprs,
            total_rows="coalesce(sum(rows_loaded), 0)",
        )
        tx.save("refresh_summary", report.agg(*aggregations))
    return report


def load_pending_batches(
    spark: SparkSession,
    source_dir: str,
    feeds: Iterable[str] | None = None,
    batch_ids: Sequence[int] = (),
    **settings,
) -> DataFrame:
    """Load all archived batches still in 'uploaded' status and return the result for each sheet.

    Tables, load log and statuses are committed atomically, so an interrupted run cannot cause a duplicate load.
    """
    workspace = Workspace(spark, source_dir, **settings)
    selected_feeds = workspace.config.choose(feeds)
    with workspace.warehouse.transaction() as tx:
        sheet_results = explode_results_by_sheet(
            load_pending(tx, workspace, selected_feeds, batch_ids), selected_feeds
        ).selectExpr(
            *["batch_id", "sheet_label", "company_id", "feed", "target_table"],
            "outcome AS sheet_status",
            "reason",
            "rows_loaded",
            "if(outcome = 'success', 'loaded', 'failed') AS batch_status",
        )
        return tx.overwrite("last_pending_load", sheet_results)


def forced_reload(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Process operators' reload requests by uploading and loading the requested feeds' files, even if unchanged.

    A file matched by multiple requests is loaded once. Results are saved to ``reload_results``, and requests
    already recorded there are skipped.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feeds = workspace.config.feeds
    with workspace.warehouse.transaction() as tx:
        requests = workspace.input("run_requests")
        if "reload_results" in tx:
            requests = requests.join(
                tx.read("reload_results"), "request_id", "left_anti"
            )
        requested_feeds = tx.stage(chosen_feeds(requests, "reload", feeds))
        files = explode_by_feed(workspace.landing.newest_versions(), feeds)
        files = files.join(
            enable_skew_join(requested_feeds.select(*OWNER_KEY).distinct()),
            OWNER_KEY,
            "left_semi",
        )
        files = with_predecessors(
            tx, workspace, hash_files(tx, workspace.landing, files, feeds)
        )
        batches = register_uploads(tx, workspace, files, workspace.landing)
        results = load_uploads(tx, workspace, feeds, batches).select(
            "batch_id", "outcome", "rows_loaded"
        )
        file_results = files.join(
            batches.select("batch_id", *UPLOAD_KEY), UPLOAD_KEY
        ).join(results, "batch_id")
        report = requested_feeds.join(file_results, OWNER_KEY).selectExpr(
            *["request_id", "feed", "file_path", "company_id"],
            "last_batch.file_md5 <=> file_md5 AS unchanged",
            f"{FILE_OUTCOME} AS outcome",
            "rows_loaded",
        )
        tx.save("reload_results", report)
    return workspace.warehouse.read("reload_results")


def decode_workbooks(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Parse every version of every landing file into the ``decoded_rows`` table, with all cells as strings.

    Files that cannot be parsed as workbooks are recorded in ``unreadable_files`` with the error. To read a
    nested directory of files, pass ``landing=LandingFolder(path)``.
    """
    workspace = Workspace(spark, source_dir, **settings)
    with workspace.warehouse.transaction() as tx:
        decoded = tx.overwrite("decoded_rows", decode(workspace.landing.files()))
        unreadable_files = decoded.filter("read_error IS NOT NULL")
        tx.overwrite(
            "unreadable_files",
            unreadable_files.select(*FILE_VERSION_KEY, "company_id", "read_error"),
        )
    valid_rows = decoded.filter("read_error IS NULL")
    return valid_rows.select(
        *FILE_VERSION_KEY, "sheet_idx", "row_no", "company_id", "sheet_name", "cells"
    )


def _upload_changes(
    tx: Transaction,
    workspace: Workspace,
    feeds: Sequence[Feed],
    force: bool = False,
    file_date: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upload changed landing files and return the change status per file and feed, along with the new batches."""
    files = hash_files(
        tx,
        workspace.landing,
        explode_by_feed(workspace.landing.newest_versions(), feeds),
        feeds,
    )
    files = detect_changes(tx, workspace, files)
    is_forced = literal(force)
    if force and ARCHIVED_FILES in tx:
        pending_uploads = (
            get_pending_uploads(tx, feeds)
            .selectExpr(*UPLOAD_KEY, "true AS is_waiting")
            .distinct()
        )
        files = files.join(pending_uploads, UPLOAD_KEY, "left")
        is_forced = "is_waiting IS NULL"
    is_uploaded = f"change_kind != 'unchanged' OR {is_forced}"
    new_date_expr = f"coalesce({literal(file_date)}, date(modified_at))"
    changes = files.selectExpr(
        *["file_path", "feed", "company_id", "file_md5"],
        "last_batch.batch_id AS previous_batch_id",
        "change_kind",
        f"if({is_uploaded}, {new_date_expr}, last_batch.file_date) AS file_date",
        "modified_at",
        f"{is_uploaded} AS is_uploaded",
    )
    changes = tx.overwrite("last_upload", changes)
    return changes, register_uploads(
        tx, workspace, changes.filter("is_uploaded"), workspace.landing, file_date
    )

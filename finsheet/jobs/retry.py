"""Retry archived batches after the cause of their failure has been fixed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sql import is_in, aliased_columns
from finsheet.operators.lookup import enable_skew_join
from finsheet.operators.periods import OWNER_KEY
from finsheet.plans.archive import Archive
from finsheet.plans.loader import apply_batches
from finsheet.plans.registry import append_to_load_order, record_loads
from finsheet.plans.results import LOAD_RESULTS, target_table
from finsheet.plans.workspace import Workspace
from finsheet.sources.warehouse import Snapshot

# Suffix that the accounting system appends to renamed headers; Vietnamese for "(new)".
RENAMED_HEADER_SUFFIX = " (mới)"


def retry_failed_batches(
    spark: SparkSession,
    source_dir: str,
    batch_ids: Sequence[int] = (),
    header_suffix: str = RENAMED_HEADER_SUFFIX,
    **settings,
) -> DataFrame:
    """Bring the tables up to date, then retry failed and invalid batches, or those listed in ``batch_ids``.

    Batches are read with the current configuration, so a field's ``other_headers`` can be used to fix its mapping.
    During the retry, headers also match with ``header_suffix`` appended. Batches are applied on top of the current
    tables in their original order. A full-replace batch superseded by a later batch that loaded rows is skipped
    as 'outdated', unless it is listed in ``batch_ids``.

    Returns each batch as 'success', 'invalid', 'no_date', 'constraint' or 'outdated', with its company's
    ``table_rows``. Successful batches are marked as loaded, so later runs do not reapply them.
    """
    workspace = Workspace(spark, source_dir, **settings)
    workspace.catch_up()
    workspace = (
        workspace.with_config(workspace.config.accepting_suffix(header_suffix))
        if header_suffix
        else workspace
    )
    feeds = workspace.config.feeds
    with workspace.warehouse.transaction() as tx:
        archive = workspace.archive(tx)
        batches = archive.batches.filter(is_in("feed", [feed.name for feed in feeds]))
        requested_batches = batches.filter(is_in("batch_id", batch_ids)).selectExpr(
            "*", "false AS is_outdated"
        )
        candidates = tx.stage(
            requested_batches
            if batch_ids
            else _get_failed_batches(tx, replace(archive, batches=batches))
        )
        batches_to_retry = append_to_load_order(
            tx, archive.batches, candidates.filter("NOT is_outdated")
        )
        results = apply_batches(tx, replace(archive, batches=batches_to_retry), feeds)
        record_loads(tx, workspace, results)

        report = candidates.join(
            results.select("batch_id", "reason", "rows_loaded"), "batch_id", "left"
        ).selectExpr(
            *["batch_id", *OWNER_KEY, f"{target_table(feeds)} AS target_table"],
            "if(is_outdated, 'outdated', coalesce(reason, 'success')) AS outcome",
            "coalesce(rows_loaded, 0) AS rows_loaded",
        )
        return tx.overwrite("last_retry", workspace.star(tx).with_table_rows(report))


def _get_failed_batches(snapshot: Snapshot, archive: Archive) -> DataFrame:
    """Return batches that are marked as failed or whose latest result is invalid, with an ``is_outdated`` flag."""
    feeds = archive.config.feeds
    results = (
        snapshot.read(LOAD_RESULTS)
        .filter(f"target_table = {target_table(feeds)}")
        .groupBy("batch_id")
    )
    results = results.agg(
        *aliased_columns(result="max_by(struct(reason, rows_loaded), loaded_at)")
    )
    batch_results = archive.batches.join(results, "batch_id", "left")
    is_replace_mode = is_in(
        "feed", [feed.name for feed in feeds if feed.load_mode == "replace"]
    )
    nonempty_full_loads = batch_results.filter(
        f"{is_replace_mode} AND status != 'failed' AND result.rows_loaded > 0"
    )
    latest_full_loads = enable_skew_join(
        nonempty_full_loads.groupBy(*OWNER_KEY).agg(
            *aliased_columns(standing="max(struct(created_at, batch_id))")
        )
    )
    failed_batches = batch_results.filter(
        "status = 'failed' OR result.reason = 'invalid'"
    ).join(latest_full_loads, OWNER_KEY, "left")
    is_outdated = (
        "coalesce(standing > struct(created_at, batch_id), false) AS is_outdated"
    )
    return failed_batches.selectExpr(*archive.batches.columns, is_outdated)

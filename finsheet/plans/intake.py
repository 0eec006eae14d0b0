"""Ingest landing files: detect changes, archive and register the files, and load pending batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from finsheet.config import Feed
from finsheet.functions.sql import case_when, is_in, literal, aliased_columns
from finsheet.operators.ordered import before_each_row
from finsheet.operators.periods import OWNER_KEY
from finsheet.operators.sheets import feed_setting
from finsheet.plans.archive import Archive
from finsheet.plans.loader import load_new_batches
from finsheet.plans.registry import next_in_load_order, record_loads
from finsheet.plans.uploads import (
    ARCHIVED_FILES,
    ARCHIVED_ROWS,
    LAST_BATCH_ID,
    INTERNAL_ID_BASE,
    archive_files,
    decode_uploads,
    filter_readable_rows,
    with_read_errors,
)
from finsheet.plans.workspace import Workspace
from finsheet.session import run_concurrently, union_all
from finsheet.sources.landing import FILE_NAME, FILE_VERSION_KEY, Landing
from finsheet.sources.partitions import (
    BATCH_GROUP,
    FEED_AND_UPLOAD_MONTH,
    MODIFIED_MONTH,
)
from finsheet.sources.warehouse import Transaction, collect_partition_labels

UPLOAD_KEY = [*FILE_VERSION_KEY, "feed"]
FILE_OUTCOME = "if(outcome = 'success', 'success', 'failed')"

SEEN_VERSIONS = "seen_versions"
"""Table of every file version that an upload has evaluated for a feed, with its hash. Exempt from retention cleanup."""

_SEEN_KEY = [*UPLOAD_KEY, "listed_size"]


def hash_files(
    tx: Transaction,
    landing: Landing,
    files: DataFrame,
    feeds: Sequence[Feed],
    streamed: bool = False,
) -> DataFrame:
    """Add ``file_md5`` and ``is_seen`` to each file version and feed, and record new versions as seen.

    File contents are read only for unseen versions. A stream replays old versions that other uploads skip and
    must then replay the latest too, so it treats only previously ``streamed`` versions as seen.
    """
    unseen, seen_dfs = tx.stage(files), []
    if SEEN_VERSIONS in tx:
        history = tx.read(
            SEEN_VERSIONS, collect_partition_labels(unseen, MODIFIED_MONTH)
        ).filter(f"streamed OR NOT {streamed}")
        files = tx.stage(
            unseen.join(
                history.groupBy(*_SEEN_KEY).agg(
                    *aliased_columns(file_md5="max(file_md5)")
                ),
                _SEEN_KEY,
                "left",
            )
        )
        unseen = files.filter("file_md5 IS NULL").drop("file_md5")
        seen_dfs = [
            files.filter("file_md5 IS NOT NULL").selectExpr("*", "true AS is_seen")
        ]
    hashed = landing.with_hashes(unseen, feeds).selectExpr(
        "*", f"{streamed} AS streamed"
    )
    hashed = tx.write(SEEN_VERSIONS, hashed, MODIFIED_MONTH).drop("streamed")
    return union_all([hashed.selectExpr("*", "false AS is_seen"), *seen_dfs])


def with_predecessors(
    tx: Transaction, workspace: Workspace, files: DataFrame
) -> DataFrame:
    """Add the ``last_batch`` and ``preceding_file`` of the same company and feed to each hashed file.

    The latest batch sorts before the files and is forward-filled to them, which avoids join skew on a hot feed.
    """
    latest_batch_agg = aliased_columns(
        batch="max(struct(created_at, batch_id, file_md5, file_date))"
    )
    latest_batches = (
        workspace.control("batch_registry", tx)
        .groupBy(*OWNER_KEY)
        .agg(*latest_batch_agg)
    )
    timeline = before_each_row(
        union_all([files, latest_batches]),
        OWNER_KEY,
        ["modified_at", "file_path"],
        tx.stage,
        last_batch=("max", "batch"),
        preceding_file=(
            "max",
            "if(batch IS NULL, struct(modified_at, file_path, file_md5), NULL)",
        ),
    )
    return timeline.filter("batch IS NULL").drop("batch")


def detect_changes(
    tx: Transaction, workspace: Workspace, files: DataFrame
) -> DataFrame:
    """Add ``change_kind``: 'new' if there is no previous batch, 'unchanged' if its hash matches, else 'changed'.

    A previously seen version also counts as unchanged. Otherwise the files of one feed would alternately be
    flagged as changed, and an old file would revert its table to stale data.
    """
    files = with_predecessors(tx, workspace, files)
    is_unchanged = "last_batch.file_md5 = file_md5 OR is_seen"
    change_kind = case_when(
        [(is_unchanged, "'unchanged'"), ("last_batch IS NULL", "'new'")], "'changed'"
    )
    return files.selectExpr("*", f"{change_kind} AS change_kind")


def register_uploads(
    tx: Transaction,
    workspace: Workspace,
    files: DataFrame,
    landing: Landing,
    file_date: date | None = None,
) -> DataFrame:
    """Archive and register one 'uploaded' batch per hashed file and feed. Return the files with their batches.

    Batch IDs are assigned by feed order, then modification time, then path, and determine the load order within
    the run. ``file_date`` is the reporting as-of date and defaults to the file's modification date.
    """
    registry = workspace.control("batch_registry", tx)
    feeds = workspace.config.feeds
    feed_no = feed_setting(feeds, lambda feed: str(feeds.index(feed)))
    files = files.selectExpr(
        *UPLOAD_KEY, "company_id", "file_md5", f"{feed_no} AS feed_no"
    )
    last_id = tx.marks.get(LAST_BATCH_ID, INTERNAL_ID_BASE)
    numbered_files, created_at = run_concurrently(
        tx.spark,
        [
            partial(
                before_each_row,
                files,
                [],
                ["feed_no", "modified_at", "file_path"],
                tx.stage,
                n=("sum", "1"),
            ),
            partial(next_in_load_order, tx, registry, tx.now),
        ],
    )
    batches = tx.stage(
        numbered_files.selectExpr("*", f"{last_id} + n + 1 AS batch_id").selectExpr(
            *["batch_id", "company_id", *UPLOAD_KEY, "file_md5"],
            f"concat('archive/c', company_id, '/', feed, '/', batch_id, '/', {FILE_NAME}) AS raw_path",
            f"coalesce({literal(file_date)}, date(modified_at)) AS file_date",
            "'uploaded' AS status",
            f"{literal(created_at)} AS created_at",
            f"{literal(created_at)} AS updated_at",
        )
    )
    batch_count, *_ = run_concurrently(
        tx.spark,
        [
            batches.count,
            lambda: archive_files(
                tx, landing.with_bytes(batches.drop("status", "updated_at"))
            ),
            partial(
                tx.upsert,
                "batch_registry",
                batches.select(*registry.columns),
                ["batch_id"],
                BATCH_GROUP,
            ),
        ],
    )
    tx.marks[LAST_BATCH_ID] = last_id + batch_count
    return batches


def get_pending_uploads(tx: Transaction, feeds: Sequence[Feed]) -> DataFrame:
    """Return the batches that this warehouse has archived but not yet loaded, each with its landing file."""
    feed_filter = is_in("feed", [feed.name for feed in feeds])
    batches = tx.stage(
        tx.read("batch_registry").filter(f"status = 'uploaded' AND {feed_filter}")
    )
    files = tx.read(
        ARCHIVED_FILES, collect_partition_labels(batches, FEED_AND_UPLOAD_MONTH)
    )
    return tx.stage(
        batches.join(files.select("batch_id", *FILE_VERSION_KEY), "batch_id")
    )


def load_uploads(
    tx: Transaction, workspace: Workspace, feeds: Sequence[Feed], batches: DataFrame
) -> DataFrame:
    """Load the given batches, which were archived by this warehouse, and record the results."""
    decode_uploads(tx)
    decoded = tx.read(
        ARCHIVED_ROWS, collect_partition_labels(batches, FEED_AND_UPLOAD_MONTH)
    )
    archive = Archive(
        workspace.config,
        with_read_errors(batches, decoded),
        filter_readable_rows(decoded),
        is_stored_by_feed=True,
    )
    return _load_and_record(tx, workspace, archive, feeds)


def load_pending(
    tx: Transaction,
    workspace: Workspace,
    feeds: Sequence[Feed],
    batch_ids: Sequence[int] = (),
) -> DataFrame:
    """Load all batches with status 'uploaded', optionally filtered by ``batch_ids``, and record the results."""
    decode_uploads(tx)
    feed_filter = is_in("feed", [feed.name for feed in feeds])
    batches = workspace.control("batch_registry", tx).filter(
        f"status = 'uploaded' AND {feed_filter}"
    )
    if batch_ids:
        batches = batches.filter(is_in("batch_id", batch_ids))
    if ARCHIVED_ROWS in tx:
        batches = with_read_errors(batches, tx.read(ARCHIVED_ROWS))
    return _load_and_record(
        tx, workspace, replace(workspace.archive(tx), batches=batches), feeds
    )


def _load_and_record(
    tx: Transaction, workspace: Workspace, archive: Archive, feeds: Sequence[Feed]
) -> DataFrame:
    results = load_new_batches(tx, archive, feeds)
    record_loads(tx, workspace, results)
    return results

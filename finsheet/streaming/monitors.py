"""Streaming monitors for the load log.

Log entries can arrive days late and must still be counted, so watermarks cannot be used to evict state. Only the
daily counts, which have one group per feed and day, therefore use Spark's state store. The other monitors keep
their state in tables, and each micro-batch writes only the affected batches or sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sql import aliased_columns
from finsheet.operators.load_log import SHEET_KEY, get_latest_entries
from finsheet.operators.lookup import Lookup, enable_skew_join
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all
from finsheet.sources.partitions import BATCH_GROUP, company_group
from finsheet.sources.warehouse import Transaction, collect_partition_labels
from finsheet.streaming.runner import DEFAULT_PACE, Pace, Stream

SESSION_GAP_MINUTES = 30
LOAD_DEADLINE = "INTERVAL 1 HOUR"

_SESSION_GAP = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_COUNT_AGGREGATES = {
    "attempt_count": "count(*)",
    "error_count": "count_if(status != 'success')",
    "rows_loaded": "coalesce(sum(if(status = 'success', rows_loaded, 0)), 0)",
}


def stream_daily_load_counts(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Maintain ``daily_load_counts``: attempts, errors and rows loaded per feed and day."""
    stream = Stream(Workspace(spark, source_dir, **settings), "daily_load_counts", pace)
    counts = (
        stream.read("load_log")
        .groupBy("feed", *aliased_columns(load_date="date(finished_at)"))
        .agg(*aliased_columns(**_COUNT_AGGREGATES))
    )

    def process_batch(tx: Transaction, updated_counts: DataFrame) -> None:
        tx.upsert(
            stream.name,
            tx.stage(updated_counts),
            ["feed", "load_date"],
            partition="year(load_date)",
        )

    return stream.run(counts, process_batch, mode="update").read(stream.name)


def stream_batch_status(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Maintain ``batch_statuses``: a batch is 'loaded' when the latest attempt for every sheet has succeeded."""
    stream = Stream(Workspace(spark, source_dir, **settings), "batch_statuses", pace)

    def process_batch(tx: Transaction, log_entries: DataFrame) -> None:
        sheet_statuses = tx.stage(get_latest_entries(log_entries))
        if stream.name in tx:
            combined = sheet_statuses.unionByName(
                _read_rows_for_batches(tx, stream.name, sheet_statuses).selectExpr(
                    "batch_id", "inline(sheets)"
                )
            )
            sheet_statuses = combined.groupBy(*SHEET_KEY).agg(
                *aliased_columns(latest="max(latest)", attempts="sum(attempts)")
            )
        tx.upsert(
            stream.name,
            _aggregate_batch_statuses(sheet_statuses),
            ["batch_id"],
            BATCH_GROUP,
        )

    return (
        stream.run(stream.read("load_log"), process_batch)
        .read(stream.name)
        .drop("sheets")
    )


def _aggregate_batch_statuses(sheet_statuses: DataFrame) -> DataFrame:
    status_aggs = aliased_columns(
        batch_status="if(min(latest.status = 'success'), 'loaded', 'failed')",
        sheet_count="count(*)",
        rows_loaded="coalesce(sum(latest.rows_loaded), 0)",
        attempt_count="sum(attempts)",
        updated_at="max(latest.finished_at)",
        sheets="collect_list(struct(sheet_label, latest, attempts))",
    )
    return sheet_statuses.groupBy("batch_id").agg(*status_aggs)


def _read_rows_for_batches(tx: Transaction, table: str, events: DataFrame) -> DataFrame:
    """Read the rows of ``table`` whose ``batch_id`` appears in ``events``."""
    existing_rows = tx.read(table, collect_partition_labels(events, BATCH_GROUP))
    return existing_rows.join(
        events.select("batch_id").distinct(), "batch_id", "left_semi"
    )


def stream_load_sessions(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Maintain ``load_sessions``: each company's load attempts, sessionized with a maximum gap of 30 minutes."""
    stream = Stream(Workspace(spark, source_dir, **settings), "load_sessions", pace)
    # Attempts in the same 30-minute bucket always share a session, so pre-aggregate to one row per company and bucket.
    minute_of_day = "(hour(finished_at) * 60 + minute(finished_at))"
    time_bucket = aliased_columns(
        day="date(finished_at)", slot=f"{minute_of_day} div {SESSION_GAP_MINUTES}"
    )

    def process_batch(tx: Transaction, log_entries: DataFrame) -> None:
        bucket_aggs = aliased_columns(
            first_at="min(finished_at)",
            last_at="max(finished_at)",
            **_COUNT_AGGREGATES,
            is_new="true",
        )
        partial_sessions = tx.stage(
            log_entries.groupBy("company_id", *time_bucket)
            .agg(*bucket_aggs)
            .drop("day", "slot")
        )
        if stream.name in tx:
            partial_sessions = union_all(
                [
                    partial_sessions,
                    _read_adjacent_sessions(tx, stream.name, partial_sessions),
                ]
            )
        key_columns = ["company_id", "first_at"]
        tx.upsert(
            stream.name,
            _find_changed_sessions(partial_sessions),
            key_columns,
            company_group(tx),
            removed="is_absorbed",
        )

    return stream.run(stream.read("load_log"), process_batch).read(stream.name)


def _read_adjacent_sessions(
    tx: Transaction, table: str, partial_sessions: DataFrame
) -> DataFrame:
    """Read existing sessions within one session gap of the time range of each company's new partial sessions."""
    time_bounds = aliased_columns(
        since=f"min(first_at) - {_SESSION_GAP}", until=f"max(last_at) + {_SESSION_GAP}"
    )
    existing_sessions = tx.read(
        table, collect_partition_labels(partial_sessions, company_group(tx))
    )
    with_bounds = existing_sessions.join(
        enable_skew_join(partial_sessions.groupBy("company_id").agg(*time_bounds)),
        "company_id",
    )
    return with_bounds.filter("last_at >= since AND first_at <= until").select(
        *existing_sessions.columns
    )


def _find_changed_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Return new or updated sessions, plus tombstones for the existing sessions merged into them."""
    window_prefix = "PARTITION BY company_id ORDER BY first_at, last_at ROWS BETWEEN UNBOUNDED PRECEDING"
    session_cutoff = (
        f"max(last_at) OVER ({window_prefix} AND 1 PRECEDING) + {_SESSION_GAP}"
    )
    session_aggs = aliased_columns(
        starts="collect_set(if(is_new, run, first_at))",
        last_at="max(last_at)",
        is_new="max(is_new)",
        **{name: f"sum({name})" for name in _COUNT_AGGREGATES},
    )
    return (
        partial_sessions.selectExpr(
            "*", f"if(first_at <= {session_cutoff}, NULL, first_at) AS starts_run"
        )
        .selectExpr(
            "*",
            "max(starts_run) OVER (PARTITION BY company_id ORDER BY first_at, last_at) AS run",
        )
        .groupBy("company_id", "run")
        .agg(*session_aggs)
        .filter("is_new")
        .selectExpr("*", "explode(starts) AS first_at")
        .selectExpr(
            "company_id",
            "first_at",
            "last_at",
            *_COUNT_AGGREGATES,
            "first_at != run AS is_absorbed",
        )
    )


def stream_upload_to_load(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Match uploads with their first successful load within an hour. ``overdue_batches`` lists those without one.

    A late-arriving log entry for an on-time load removes its batch from ``overdue_batches``.
    """
    stream = Stream(Workspace(spark, source_dir, **settings), "upload_waits", pace)
    uploads = stream.read("batch_registry").select(
        "batch_id", "company_id", "feed", "created_at"
    )
    loads = (
        stream.read("load_log")
        .filter("status = 'success'")
        .select("batch_id", "finished_at")
    )

    def process_batch(tx: Transaction, events: DataFrame) -> None:
        events = tx.stage(events)
        tx.save("upload_events", events, BATCH_GROUP)
        wait_times = tx.stage(
            _match_uploads_to_loads(
                tx.stage(_read_rows_for_batches(tx, "upload_events", events))
            )
        )
        tx.upsert(stream.name, wait_times, ["batch_id"], BATCH_GROUP)
        alerts = wait_times.selectExpr("*", "NOT overdue AS is_cleared")
        tx.upsert(
            "overdue_batches", alerts, ["batch_id"], BATCH_GROUP, removed="is_cleared"
        )

    return stream.run(union_all([uploads, loads]), process_batch).read(stream.name)


def _match_uploads_to_loads(events: DataFrame) -> DataFrame:
    """Left join each upload to its first on-time load. Loads whose upload has not arrived yet are excluded."""
    uploads = events.filter("created_at IS NOT NULL").drop("finished_at")
    loads = events.filter("finished_at IS NOT NULL").select("batch_id", "finished_at")
    matched_loads = Lookup(uploads, "batch_id").attach(
        loads, "batch_id", ["finished_at"], created_at="created_at"
    )
    on_time_loads = matched_loads.filter(
        f"finished_at BETWEEN created_at AND created_at + {LOAD_DEADLINE}"
    )
    first_loads = on_time_loads.groupBy("batch_id").agg(
        *aliased_columns(first_loaded_at="min(finished_at)")
    )
    return uploads.join(first_loads, "batch_id", "left").selectExpr(
        "*",
        "(first_loaded_at - created_at) div INTERVAL 1 SECOND AS wait_seconds",
        "first_loaded_at IS NULL AS overdue",
    )

"""Load tables incrementally as files land and batches are registered."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.money import total
from finsheet.functions.sql import literal, aliased_columns
from finsheet.functions.text import normalize_code
from finsheet.plans.intake import (
    FILE_OUTCOME,
    UPLOAD_KEY,
    hash_files,
    load_uploads,
    register_uploads,
    with_predecessors,
)
from finsheet.plans.workspace import Workspace
from finsheet.sources.landing import Landing, explode_by_feed
from finsheet.sources.warehouse import Transaction
from finsheet.streaming.runner import DEFAULT_PACE, Pace, Stream


def stream_landing_ingest(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Archive, register and load each incoming file version whose contents differ from its feed's previous version.

    Versions are expected in modification time order across micro-batches. Returns ``ingested_files``: each version
    registered as a batch, with its outcome. Errors are recorded in ``load_log``.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feeds = workspace.config.feeds

    def ingest_micro_batch(tx: Transaction, landing_df: DataFrame) -> None:
        landing = Landing(landing_df, workspace.landing_folder)
        hashed_df = hash_files(
            tx,
            landing,
            explode_by_feed(landing.versions(), feeds),
            feeds,
            streamed=True,
        )
        new_files_df = with_predecessors(tx, workspace, hashed_df.filter("NOT is_seen"))
        changed_df = new_files_df.filter(
            "file_md5 IS DISTINCT FROM coalesce(preceding_file.file_md5, last_batch.file_md5)"
        )
        batches_df = register_uploads(tx, workspace, changed_df, landing)
        results_df = load_uploads(tx, workspace, feeds, batches_df)
        results_df = results_df.selectExpr(
            "batch_id", f"{FILE_OUTCOME} AS outcome", "rows_loaded"
        )
        ingested_df = batches_df.select(
            "batch_id", *UPLOAD_KEY, "company_id", "file_md5"
        ).join(results_df, "batch_id")
        tx.save("ingested_files", ingested_df)

    stream = Stream(workspace, "landing_ingest", pace)
    return (
        stream.run(stream.read("landing_files"), ingest_micro_batch)
        .read("ingested_files")
        .drop("batch_id")
    )


def follow_registry(
    workspace: Workspace, feed_name: str, pace: Pace = DEFAULT_PACE
) -> DataFrame:
    """Load a feed's batches as they are registered and return its table. Precedence follows load order, not arrival order."""
    feed = workspace.config.feed(feed_name)

    def load_micro_batch(tx: Transaction, batches_df: DataFrame) -> None:
        workspace.load_within(
            tx,
            [feed.name],
            replace(workspace.archive(tx), batches=tx.stage(batches_df)),
        )

    stream = Stream(workspace, f"follow_{feed.name}", pace)
    registry_df = stream.read("batch_registry").filter(f"feed = {literal(feed.name)}")
    return stream.run(registry_df, load_micro_batch).read(feed.target_table)


def stream_purchase_loads(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Load purchase lines incrementally and return daily totals per company, with each day's source batch."""
    lines_df = follow_registry(
        Workspace(spark, source_dir, **settings), "fact_inventory_inward", pace
    )
    agg_exprs = aliased_columns(
        batch_id="max(batch_id)",
        line_count="count(*)",
        inward_value=total("inward_value"),
    )
    return (
        lines_df.filter("posting_date IS NOT NULL")
        .groupBy("company_id", "posting_date")
        .agg(*agg_exprs)
    )


def stream_current_loans(
    spark: SparkSession, source_dir: str, pace: Pace = DEFAULT_PACE, **settings
) -> DataFrame:
    """Load loans incrementally and return current totals by company and bank."""
    loans_df = follow_registry(
        Workspace(spark, source_dir, **settings), "fact_loan", pace
    )
    agg_exprs = aliased_columns(
        batch_id="max(batch_id)",
        contract_count="count(*)",
        remaining_principal=total("remaining_principal"),
        first_maturity="min(maturity_date)",
    )
    return loans_df.groupBy(
        "company_id",
        *aliased_columns(bank_code=f"coalesce({normalize_code('bank_code')}, '')"),
    ).agg(*agg_exprs)

"""Operational reports: upload history, daily run summaries, and audits of date-range loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from finsheet.config import Feed
from finsheet.functions.money import money, total
from finsheet.functions.sql import case_when, aliased_columns
from finsheet.functions.text import normalize_code
from finsheet.operators.load_log import get_latest_entries
from finsheet.operators.ordered import before_each_row
from finsheet.operators.periods import OWNER_KEY, clip_range_to_year
from finsheet.plans.archive import Archive
from finsheet.plans.workspace import Workspace
from finsheet.session import run_concurrently, materialize, union_all

# Ledger amount columns and the sign applied to each when summing.
SIGNED_AMOUNTS = {
    "outward_value": "+",
    "inward_value": "+",
    "debit_amount": "+",
    "credit_amount": "-",
}


def batch_history(
    spark: SparkSession, source_dir: str, limit: int = 20, **settings
) -> DataFrame:
    """Return the latest ``limit`` batches per company and feed. Spark applies the group limit before the shuffle."""
    history_no = "row_number() OVER (PARTITION BY company_id, feed ORDER BY created_at DESC, batch_id DESC)"
    return (
        Workspace(spark, source_dir, **settings)
        .control("batch_registry")
        .selectExpr(
            *OWNER_KEY,
            f"{history_no} AS history_no",
            "batch_id",
            "file_date",
            "status",
            "created_at",
        )
        .filter(f"history_no <= {int(limit)}")
    )


def run_summary(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Count successful, failed and unattempted batches, and rows loaded, per company and upload date."""
    workspace = Workspace(spark, source_dir, **settings)
    batch_aggs = aliased_columns(
        succeeded="min(latest.status = 'success')",
        rows_loaded="sum(latest.rows_loaded)",
    )
    attempted = (
        get_latest_entries(workspace.control("load_log"))
        .groupBy("batch_id")
        .agg(*batch_aggs)
    )
    run_aggs = aliased_columns(
        batch_count="count(*)",
        success_count="count_if(succeeded)",
        failed_count="count_if(NOT succeeded)",
        untried_count="count_if(succeeded IS NULL)",
        total_rows="coalesce(sum(if(succeeded, rows_loaded, 0)), 0)",
    )
    batches = workspace.control("batch_registry").join(attempted, "batch_id", "left")
    return batches.groupBy(
        "company_id", *aliased_columns(run_date="date(created_at)")
    ).agg(*run_aggs)


def load_period_audit(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the date range and the inserted, deleted and remaining row counts of each range-loaded batch.

    A batch's rows for a given day are deleted by the next batch covering that day, so no load has to be replayed.
    """
    archive = Workspace(spark, source_dir, **settings).archive()
    batches = _stage_dated_batches(
        archive, _stage_ledger_totals(archive, by_voucher=False)
    )
    latest_first = [desc("created_at"), desc("batch_id")]
    next_batch = ("min", "struct(created_at, batch_id)")
    covered_days = before_each_row(
        _explode_covered_days(batches),
        [*OWNER_KEY, "day"],
        latest_first,
        next=next_batch,
    )
    row_counts = covered_days.groupBy(
        *aliased_columns(batch_id="coalesce(next.batch_id, batch_id)")
    ).agg(
        *aliased_columns(
            deleted="sum(if(next IS NULL, 0, day_rows))",
            left="sum(if(next IS NULL, day_rows, 0))",
        )
    )
    return batches.join(row_counts, "batch_id", "left").selectExpr(
        *[
            "batch_id",
            *OWNER_KEY,
            "min_date",
            "max_date",
            "rows_inserted",
            "undated_rows",
        ],
        "coalesce(deleted, 0) AS rows_deleted",
        "coalesce(left, 0) + undated_rows AS rows_left",
    )


def restated_vouchers(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the vouchers each ledger export 'added', 'removed' or 'changed' on days covered by an earlier export.

    Vouchers are compared by line count and total amount against the most recent earlier export covering that day.
    """
    archive = Workspace(spark, source_dir, **settings).archive()
    vouchers = _stage_ledger_totals(archive, by_voucher=True)
    load_order = ["created_at", "batch_id"]
    previous_batch = ("max", "struct(created_at, batch_id)")
    covered_days = before_each_row(
        _explode_covered_days(_stage_dated_batches(archive, vouchers)),
        [*OWNER_KEY, "day"],
        load_order,
        last=previous_batch,
    )
    overlapping_days = covered_days.filter("last IS NOT NULL").selectExpr(
        *[
            *OWNER_KEY,
            "batch_id AS new_batch_id",
            "last.batch_id AS previous_batch_id",
            "date_from_unix_date(day) AS day",
        ],
        "explode(array(batch_id, last.batch_id)) AS batch_id",
    )
    predicates = {
        "old": "batch_id = previous_batch_id",
        "new": "batch_id = new_batch_id",
    }
    aggs = {
        f"{version}_lines": f"sum(if({predicate}, lines, 0))"
        for version, predicate in predicates.items()
    }
    aggs |= {
        f"{version}_amount": total(f"if({predicate}, amount, 0)")
        for version, predicate in predicates.items()
    }
    change_kind = case_when(
        [("old_lines = 0", "'added'"), ("new_lines = 0", "'removed'")], "'changed'"
    )
    return (
        overlapping_days.join(vouchers, ["batch_id", "day"])
        .groupBy("new_batch_id", "day", "voucher_no", *OWNER_KEY, "previous_batch_id")
        .agg(*aliased_columns(**aggs))
        .filter("old_lines != new_lines OR old_amount != new_amount")
        .selectExpr(
            *[
                "new_batch_id AS batch_id",
                "day AS posting_date",
                "voucher_no",
                *OWNER_KEY,
                "previous_batch_id",
            ],
            *[f"{change_kind} AS change_kind", *aggs],
        )
    )


def _stage_ledger_totals(archive: Archive, by_voucher: bool) -> DataFrame:
    """Materialize daily line counts per usable range batch; ``by_voucher`` adds a voucher key and an ``amount``."""

    def aggregate_feed(feed: Feed) -> DataFrame:
        table = archive.tables[feed.target_table]
        keys = {"day": table.period}
        aggs = {"lines": "count(*)"}
        if by_voucher:
            signs = {
                name: sign
                for name, sign in SIGNED_AMOUNTS.items()
                if name in table.columns
            }
            keys["voucher_no"] = (
                f"coalesce({normalize_code('voucher_no')}, '')"
                if "voucher_no" in table.columns
                else "''"
            )
            aggs["amount"] = total(
                "0"
                + "".join(
                    f" {sign} coalesce({money(name)}, 0)"
                    for name, sign in signs.items()
                )
            )
        return (
            archive.yields(feed.name)
            .groupBy("batch_id", *aliased_columns(**keys))
            .agg(*aliased_columns(**aggs))
        )

    actions = [
        partial(aggregate_feed, feed)
        for feed in archive.config.feeds
        if feed.load_mode == "range"
    ]
    return materialize(
        union_all(run_concurrently(archive.batches.sparkSession, actions))
    )


def _stage_dated_batches(archive: Archive, totals: DataFrame) -> DataFrame:
    """Materialize the batches that have dated rows, with their date range and daily row counts (``rows_by_day``)."""
    aggs = aliased_columns(
        min_date="min(day)",
        max_date="max(day)",
        rows_inserted="sum(lines)",
        undated_rows="sum(if(day IS NULL, lines, 0))",
        rows_by_day="map_from_entries(collect_list(if(day IS NULL, NULL, struct(day, lines))))",
    )
    batch_stats = (
        totals.groupBy("batch_id", "day")
        .agg(*aliased_columns(lines="sum(lines)"))
        .groupBy("batch_id")
        .agg(*aggs)
    )
    batch_metadata = archive.batches.select("batch_id", *OWNER_KEY, "created_at")
    return materialize(
        batch_stats.filter("min_date IS NOT NULL").join(batch_metadata, "batch_id")
    )


def _explode_covered_days(batches: DataFrame) -> DataFrame:
    """Explode each batch's range to one row per day with ``day_rows``, skipping years where the feed has no rows."""
    years = batches.selectExpr(
        "*", "explode(sequence(year(min_date), year(max_date))) AS year"
    )
    has_rows = "exists(map_keys(rows_by_day), day -> year(day) = year)"
    populated_years = years.filter(has_rows)
    join_keys = [*OWNER_KEY, "year"]
    gap_years = years.filter(f"NOT {has_rows}").join(
        populated_years.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    first_day, last_day = clip_range_to_year("min_date", "max_date")
    return (
        populated_years.unionByName(gap_years)
        .selectExpr(
            "*",
            f"explode(sequence(unix_date({first_day}), unix_date({last_day}))) AS day",
        )
        .selectExpr(
            *OWNER_KEY,
            "day",
            "created_at",
            "batch_id",
            "rows_by_day[date_from_unix_date(day)] AS day_rows",
        )
    )

"""Load any number of batches into their target tables in a single transaction.

1. Validate the sheets of all batches and summarize their rows (counts, dates and constraint violations only).
2. Determine each batch's outcome and assign its periods and surrogate keys, for all tables in one pass.
3. Cast rows only for batches that retain any, and write each table once, touching only the affected partitions.
4. Relink the tables whose dependencies changed.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, Row

from finsheet.config import Feed
from finsheet.functions.sql import case_when, is_in, literal, aliased_columns
from finsheet.operators.constraints import VIOLATIONS, MISSING_KEY, violation_conditions
from finsheet.operators.lookup import with_hash_join_hint
from finsheet.operators.sheets import ORIGIN_COLUMNS
from finsheet.operators.validation import check_batches
from finsheet.plans.archive import MAX_SEPARATE_SCANS, Archive
from finsheet.plans.placement import (
    KEYS_USED_EXPR,
    key_counter_name,
    assign_periods_and_keys,
)
from finsheet.plans.results import (
    LOAD_RESULTS,
    summarize_batches,
    build_batch_results,
    earlier_results,
    results_partition,
    target_table,
)
from finsheet.plans.tables import Table, group_in_dependency_order
from finsheet.plans.writer import link_table, write_table
from finsheet.session import run_concurrently, fits_single_task, no_rows, union_all
from finsheet.sources.partitions import company_group
from finsheet.sources.warehouse import Transaction

log = logging.getLogger(__name__)

REJECTED_ROWS = "rejected_rows"
REFUSED_BATCHES = "batches:refused"
"""Key in ``tx.marks`` for the cumulative count of rejected batches across all loads."""
MIN_CONTESTED_BATCHES = 2
"""Below this many batches per company, most of a feed's rows are retained, so they are staged instead of read twice."""
HELD_FROM = 50
"""Minimum batches per shuffle partition at which a contested feed's lines are cached instead of read twice.

Spark does not coalesce small cached partitions, so for a small feed the task overhead costs more than a second scan.
"""


def load_new_batches(
    tx: Transaction, archive: Archive, feeds: Sequence[Feed]
) -> DataFrame:
    """Load the feeds' archived batches not yet applied to their target table, and return the results of all batches."""
    if (previous_results := earlier_results(tx, archive.batches, feeds)) is None:
        return apply_batches(tx, archive, feeds)
    previous_results = previous_results.filter(
        f"target_table = {target_table(feeds)}"
    ).join(archive.batches, ["batch_id", "feed"], "semi")
    latest_results = (
        previous_results.groupBy("batch_id")
        .agg(*aliased_columns(result="max_by(struct(*), loaded_at)"))
        .select("result.*")
    )
    new_batches = tx.stage(
        archive.batches.join(previous_results, "batch_id", "left_anti")
    )
    min_id, max_id = new_batches.selectExpr("min(batch_id)", "max(batch_id)").first()
    if min_id is None:
        return latest_results
    # The ID range filter is pushed down to the Parquet scan, which skips the files of older batches.
    recent_rows = archive.sheet_rows.filter(f"batch_id BETWEEN {min_id} AND {max_id}")
    return union_all(
        [
            apply_batches(
                tx, replace(archive, batches=new_batches, sheet_rows=recent_rows), feeds
            ),
            latest_results,
        ]
    )


def apply_batches(
    tx: Transaction, archive: Archive, feeds: Sequence[Feed], clear: bool = False
) -> DataFrame:
    """Apply all archived batches of the given feeds and return their ``load_results`` rows."""
    feed_stats, uncontested_feeds, cached_feeds = [], set(), set()
    if len(feeds) > MAX_SEPARATE_SCANS:
        archive = replace(archive, batches=tx.stage(archive.batches))
        agg_exprs = aliased_columns(
            batches="count(*)",
            per_company="count(*) / approx_count_distinct(company_id)",
        )
        feed_stats = archive.batches.groupBy("feed").agg(*agg_exprs).collect()
        batches_per_company = {row.feed: row.per_company for row in feed_stats}
        feeds = [feed for feed in feeds if feed.name in batches_per_company] or feeds[
            :1
        ]
        uncontested_feeds = {
            name
            for name, avg_batches in batches_per_company.items()
            if avg_batches < MIN_CONTESTED_BATCHES
        }
        shuffle_partitions = int(tx.spark.conf.get("spark.sql.shuffle.partitions"))
        cached_feeds = {
            row.feed
            for row in feed_stats
            if row.batches >= HELD_FROM * shuffle_partitions
        } - uncontested_feeds
    if archive.is_worth_sorting(feeds):
        archive = archive.with_rows_of(
            archive.batches, sum(row.batches for row in feed_stats)
        )
        archive = archive.sorted_by_feed(feeds, tx.stage)
    else:
        archive = archive.only(archive.batches)
    validate = cache(partial(_validate_batches, tx, archive, feeds))
    results = []
    for tables in group_in_dependency_order(
        archive.tables[feed.target_table] for feed in feeds
    ):
        group_feeds = [
            feed for table in tables for feed in table.feeds if feed in feeds
        ]
        results.append(
            _load_tables(
                tx,
                archive,
                tables,
                group_feeds,
                validate,
                uncontested_feeds,
                cached_feeds,
                clear,
            )
        )
    return union_all(results)


def reset_load_state(tx: Transaction, tables: Sequence[Table]) -> None:
    """Drop the given tables along with their surrogate key counters and load results."""
    for table in tables:
        tx.drop(table.name)
        tx.drop(table.loaded_name)
        tx.marks.pop(key_counter_name(table), None)
    if LOAD_RESULTS in tx:
        table_names = {table.name for table in tables}
        stale_partitions = [
            label
            for label in tx.partitions(LOAD_RESULTS)
            if label.partition("-")[0] in table_names
        ]
        tx.save(
            LOAD_RESULTS,
            tx.read(LOAD_RESULTS, []),
            results_partition(tx),
            replacing=stale_partitions,
        )


def _validate_batches(
    tx: Transaction, archive: Archive, feeds: Sequence[Feed]
) -> DataFrame:
    validated_batches = check_batches(archive.batches, archive.sheet_rows, feeds).drop(
        "verdicts"
    )
    return tx.stage(validated_batches) if len(feeds) > 1 else validated_batches


def _load_tables(
    tx: Transaction,
    archive: Archive,
    tables: list[Table],
    feeds: list[Feed],
    validate: Callable[[], DataFrame],
    uncontested_feeds: set[str],
    cached_feeds: set[str],
    clear: bool,
) -> DataFrame:
    @cache
    def read_lookup_table(name: str) -> DataFrame:
        """Read a lookup table, memoized so that both scans of a feed see its state from before any writes."""
        return (
            tx.read(name)
            if name in tx
            else no_rows(tx.spark, archive.tables[name].schema())
        )

    def stage_if_multiple_feeds(rows: DataFrame) -> DataFrame:
        """Stage rows so that feeds are planned and run concurrently. A single feed is inlined in the results plan."""
        return tx.stage(rows) if len(feeds) > 1 else rows

    @cache
    def get_cached_lines(feed: Feed) -> DataFrame:
        lines = archive.lines(feed, read_lookup_table)
        return tx.hold(lines.drop(*(set(lines.columns) - archive.line_columns(feed))))

    def read_rows(feed: Feed) -> DataFrame:
        if feed.name in cached_feeds:
            return archive.rows_from(get_cached_lines(feed), feed)
        rows = archive.rows(feed, read_lookup_table)
        return tx.stage(rows) if feed.name in uncontested_feeds else rows

    def read_batch_rows(feed: Feed, batches: DataFrame, max_batches: int) -> DataFrame:
        if feed.name in cached_feeds:
            batch_ids = with_hash_join_hint(batches.select("batch_id"), max_batches)
            return archive.rows_from(
                get_cached_lines(feed).join(batch_ids, "batch_id", "left_semi"), feed
            )
        return archive.with_rows_of(batches, max_batches).rows(feed, read_lookup_table)

    def read_and_summarize(table: Table) -> tuple[list[DataFrame], DataFrame | None]:
        rows_by_feed = {
            feed.name: read_rows(feed) for feed in table.feeds if feed in feeds
        }
        if rows_by_feed.keys() <= uncontested_feeds:
            return list(rows_by_feed.values()), None
        return list(rows_by_feed.values()), stage_if_multiple_feeds(
            union_all(
                summarize_batches([(rows, table)]) for rows in rows_by_feed.values()
            )
        )

    steps = [validate, partial(earlier_results, tx, archive.batches, feeds)]
    validated_batches, previous_results, *table_inputs = run_concurrently(
        tx.spark, [*steps, *(partial(read_and_summarize, table) for table in tables)]
    )
    summaries = [summary for _, summary in table_inputs if summary is not None]
    if staged_inputs := [
        (rows, table)
        for table, (feed_dfs, summary) in zip(tables, table_inputs)
        if summary is None
        for rows in feed_dfs
    ]:
        summaries.append(summarize_batches(staged_inputs))
    validated_batches = validated_batches.filter(
        is_in("feed", [feed.name for feed in feeds])
    )
    results = build_batch_results(validated_batches, union_all(summaries), feeds, clear)
    results = results.selectExpr("*", f"{literal(tx.now)} AS loaded_at")
    assignments = _stage_by_table(
        tx, tables, assign_periods_and_keys(tx, tables, results, previous_results)
    )
    results = assignments.select(*results.columns)
    totals = _collect_load_totals(
        tx,
        tables,
        assignments.coalesce(1) if fits_single_task(assignments) else assignments,
    )
    tx.marks[REFUSED_BATCHES] = tx.marks.get(REFUSED_BATCHES, 0) + sum(
        total.batches for total in totals if total.reason
    )

    def write_target_table(
        table: Table, feed_dfs: list[DataFrame], change_totals: list[Row]
    ) -> None:
        """Write one table. Any second scan of a feed is limited to the batches that retain rows."""
        rows_by_feed = dict(
            zip((feed.name for feed in table.feeds if feed in feeds), feed_dfs)
        )
        if table.claims_periods and (
            contested_feeds := rows_by_feed.keys() - uncontested_feeds
        ):
            retained_batches = assignments.filter(
                f"target_table = {literal(table.name)} AND kept IS NOT NULL"
            )
            max_batches = sum(total.changes for total in change_totals)
            rows_by_feed |= {
                feed.name: read_batch_rows(feed, retained_batches, max_batches)
                for feed in table.feeds
                if feed.name in contested_feeds
            }
        affected_partitions = {
            label for total in change_totals for label in total.partitions
        }
        write_table(
            tx,
            table,
            list(rows_by_feed.values()),
            assignments,
            affected_partitions,
            sum(total.periods for total in change_totals),
            previous_results,
        )

    writes = {
        LOAD_RESULTS: partial(tx.save, LOAD_RESULTS, results, results_partition(tx))
    }
    changed_groups = {}
    for table, (feed_dfs, _) in zip(tables, table_inputs):
        table_totals = [total for total in totals if total.target_table == table.name]
        if not table_totals:
            continue
        _log_totals(table, table_totals)
        tx.declare(table.name, table.schema())
        if change_totals := [total for total in table_totals if total.changes]:
            changed_groups[table.name] = {
                total.company_group for total in change_totals
            }
            writes[table.name] = partial(
                write_target_table, table, feed_dfs, change_totals
            )
        if table.surrogate_key != "restart":
            tx.marks[key_counter_name(table)] = tx.marks.get(
                key_counter_name(table), 0
            ) + sum(total.keys_used for total in change_totals)
        if any(violation_conditions(feed) for feed in table.feeds):
            writes[f"{table.name}_{REJECTED_ROWS}"] = partial(
                _write_rejected_rows, tx, table, union_all(feed_dfs)
            )
    _write_and_link(tx, archive, writes, changed_groups)
    return results


def _stage_by_table(
    tx: Transaction, tables: list[Table], assignments: DataFrame
) -> DataFrame:
    """Stage batch assignments. With many tables, partition by table so that each write reads only its own batches."""
    if len(tables) <= MAX_SEPARATE_SCANS:
        return tx.stage(assignments)
    return tx.stage(
        assignments.hint("rebalance", "target_table"), partition_by="target_table"
    )


def _write_and_link(
    tx: Transaction,
    archive: Archive,
    writes: dict[str, Callable[[], object]],
    changed_groups: dict[str, set[str]],
) -> None:
    """Write and link tables concurrently. Linking waits only for the dimensions it reads, not for large fact tables."""
    linked_tables = [table for table in archive.tables.values() if table.link]
    link_dependencies = {
        name for table in linked_tables for name in (table.name, *table.link.looks_up)
    }

    def write_then_link() -> None:
        run_concurrently(
            tx.spark,
            [write for name, write in writes.items() if name in link_dependencies],
        )
        run_concurrently(
            tx.spark,
            [
                partial(link_table, tx, archive, table, changed_groups)
                for table in linked_tables
            ],
        )

    run_concurrently(
        tx.spark,
        [
            write_then_link,
            *(write for name, write in writes.items() if name not in link_dependencies),
        ],
    )


def _collect_load_totals(
    tx: Transaction, tables: list[Table], assignments: DataFrame
) -> list[Row]:
    """Collect counts and affected partitions per table, company group and reason. Row count and size are bounded."""
    partition_cases = [
        (
            f"target_table = {literal(table.name)}",
            f"transform(kept, day -> {table.partition(tx, 'day')})",
        )
        for table in tables
        if table.date_column
    ]
    # Undated rows are append-only, so their partition is excluded from the affected partitions.
    partitions_expr = f"filter(array_distinct({case_when(partition_cases, f'array({company_group(tx)})')}), p -> p NOT LIKE '%-undated')"
    agg_exprs = aliased_columns(
        batches="count(*)",
        changes="count_if(size(periods) > 0 OR rows_loaded > 0)",
        periods="sum(if(kept IS NULL, 0, size(kept)))",
        keys_used=f"sum({KEYS_USED_EXPR})",
        rows_loaded="sum(rows_loaded)",
        undated_rows="sum(undated_rows)",
        skipped_sheets="sum(size(skipped_sheets))",
        warnings="sum(size(warnings))",
        partitions=f"array_distinct(flatten(collect_set(sort_array({partitions_expr}))))",
    )
    return (
        assignments.groupBy(
            "target_table", "reason", *aliased_columns(company_group=company_group(tx))
        )
        .agg(*agg_exprs)
        .collect()
    )


def _log_totals(table: Table, totals: list[Row]) -> None:
    counts = Counter()
    for total in totals:
        if total.reason:
            counts[f"batches refused as {total.reason}"] += total.batches
        else:
            for metric in (
                "batches",
                "rows_loaded",
                "undated_rows",
                "skipped_sheets",
                "warnings",
            ):
                counts[metric.replace("_", " ")] += total[metric]
    counts = +counts
    level = (
        logging.INFO if set(counts) <= {"batches", "rows loaded"} else logging.WARNING
    )
    summary = ", ".join(f"{count} {metric}" for metric, count in sorted(counts.items()))
    log.log(level, "%s: %s (details in %s)", table.name, summary, LOAD_RESULTS)


def _write_rejected_rows(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Save rows with a constraint violation or a missing key so that the source workbook can be corrected."""
    rejected_rows = rows.filter(
        f"{VIOLATIONS} IS NOT NULL OR {MISSING_KEY}"
    ).selectExpr(
        *ORIGIN_COLUMNS,
        f"coalesce({VIOLATIONS}, 'the key is missing') AS problem",
        *[f"`{name}`" for name in table.columns],
        f"{literal(tx.now)} AS loaded_at",
    )
    tx.save(f"{table.name}_{REJECTED_ROWS}", rejected_rows)

"""Write the net changes from multiple batches to a table, rewriting only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from finsheet.functions.sql import literal, aliased_columns, with_sql_columns
from finsheet.operators.constraints import MISSING_KEY, last_write_per_key
from finsheet.operators.lookup import with_hash_join_hint
from finsheet.operators.periods import OWNER_KEY, is_period_retained
from finsheet.operators.sheets import feed_setting, reads_one_sheet
from finsheet.plans.archive import LINE_NUMBER, Archive
from finsheet.plans.conditions import find_deletions, apply_deletions
from finsheet.plans.placement import key_counter_name
from finsheet.plans.tables import Table, prune_partitions
from finsheet.session import run_concurrently, no_rows, union_all
from finsheet.sources.partitions import company_group
from finsheet.sources.warehouse import Transaction, collect_partition_labels
from finsheet.transforms.registry import WARNING

log = logging.getLogger(__name__)

CONDITION_COUNTS = "condition_load_counts"
LINK_WARNINGS = "link_warnings"


def write_table(
    tx: Transaction,
    table: Table,
    feed_dfs: list[DataFrame],
    batches_df: DataFrame,
    affected_partitions: set[str],
    period_count: int,
    previous_batches_df: DataFrame | None,
) -> None:
    """Write the retained rows of the batches in ``batches_df``.

    ``period_count`` is the number of periods assigned to these batches; ``affected_partitions`` covers those periods.
    """
    is_loaded = f"target_table = {literal(table.name)} AND rows_loaded > 0"
    output_df = union_all(
        _to_stored_rows(table, df, batches_df.filter(is_loaded), tx.now)
        for df in feed_dfs
    )
    if table.load_mode == "condition":
        loads_df = (
            batches_df
            if previous_batches_df is None
            else union_all([batches_df, previous_batches_df])
        )
        _delete_and_insert(tx, table, tx.stage(output_df), loads_df.filter(is_loaded))
        return
    partitions_to_rewrite = (
        []
        if table.load_mode == "append"
        else sorted(affected_partitions & tx.partitions(table.loaded_name).keys())
    )
    if partitions_to_rewrite:
        replaced_periods_df = batches_df.filter(
            f"target_table = {literal(table.name)}"
        ).selectExpr(*OWNER_KEY, "explode(kept) AS _period")
        existing_df = tx.read(table.loaded_name, partitions_to_rewrite).selectExpr(
            "*", f"{table.period} AS _period"
        )
        retained_df = existing_df.join(
            with_hash_join_hint(replaced_periods_df, period_count),
            replaced_periods_df.columns,
            "left_anti",
        )
        output_df = union_all([output_df, retained_df.drop("_period")])
    if table.load_mode == "upsert":
        output_df = last_write_per_key(output_df, ["company_id", *table.upsert_key])
    _save_partitioned(tx, table, table.loaded_name, output_df, partitions_to_rewrite)


def restart_keys(tx: Transaction, table: Table) -> None:
    """Regenerate all surrogate keys if the table switched from continuous keys to ``restart`` since its last load."""
    if table.surrogate_key == "restart" and tx.marks.pop(key_counter_name(table), None):
        _save_partitioned(
            tx, table, table.name, tx.read(table.name), list(tx.partitions(table.name))
        )


def _save_partitioned(
    tx: Transaction, table: Table, name: str, rows: DataFrame, replacing: list[str]
) -> None:
    if table.surrogate_key == "restart" and name == table.name:
        # These tables hold one workbook per company and feed, which bounds the window partition size.
        feed_index = feed_setting(
            table.feeds, lambda feed: str(table.feeds.index(feed))
        )
        order_by = ", ".join(
            [*(table.link.key_order if table.link else ()), feed_index, "row_key"]
        )
        rows = with_sql_columns(
            rows,
            row_key=f"bigint(row_number() OVER (PARTITION BY company_id ORDER BY {order_by}))",
        )
    tx.save(
        name, rows, table.partition(tx), replacing, sort_by=["company_id", "row_key"]
    )


def _delete_and_insert(
    tx: Transaction, table: Table, inserts_df: DataFrame, loads_df: DataFrame
) -> None:
    """Apply conditional deletes, insert the new rows and record the counts per batch.

    A delete condition can match any month, so all partitions of the affected companies are scanned.
    Only partitions with deletions are rewritten.
    """

    def union_with_existing(partitions: list[str]) -> DataFrame:
        return (
            union_all([inserts_df, tx.read(table.loaded_name, partitions)])
            if partitions
            else inserts_df
        )

    company_partitions = prune_partitions(
        tx, table.loaded_name, collect_partition_labels(inserts_df, company_group(tx))
    )
    deletions_df = find_deletions(
        table,
        union_with_existing(company_partitions),
        loads_df,
        table.partition(tx),
        tx.stage,
    )
    partitions_to_rewrite = sorted(
        set(company_partitions).intersection(
            collect_partition_labels(deletions_df, "partition")
        )
    )
    _save_partitioned(
        tx,
        table,
        table.loaded_name,
        apply_deletions(
            table, union_with_existing(partitions_to_rewrite), deletions_df
        ),
        partitions_to_rewrite,
    )

    change_dfs = [
        inserts_df.selectExpr("batch_id", "1 AS added"),
        deletions_df.selectExpr("deleted_by AS batch_id", "count"),
    ]
    agg_exprs = aliased_columns(
        rows_deleted="coalesce(sum(count), 0)",
        rows_inserted="count(added)",
        loaded_at=literal(tx.now),
    )
    changes_by_batch = union_all(change_dfs).groupBy(
        *aliased_columns(target_table=literal(table.name)), "batch_id"
    )
    tx.save(CONDITION_COUNTS, changes_by_batch.agg(*agg_exprs))


def _to_stored_rows(
    table: Table, rows: DataFrame, batches_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return the retained rows of valid batches, with surrogate key and lineage columns."""
    sheet_offset = "aggregate(sheets, 0L, (n, s) -> n + if(s.sheet_idx < sheet.sheet_idx, s.lines, 0))"
    if table.claims_periods:
        batches_df = batches_df.filter("kept IS NOT NULL")
    sheets_df = batches_df.selectExpr("*", "explode(sheets) AS sheet").selectExpr(
        "batch_id",
        "sheet.sheet_idx AS _sheet_idx",
        f"last_key + {sheet_offset} AS _last_key",
        *[f"{name} AS _{name}" for name in ("source_file", "created_at", "kept")],
    )
    metadata_exprs = {
        "row_key": f"_last_key + {LINE_NUMBER}",
        "source_file": "_source_file",
        "loaded_at": literal(loaded_at),
        "written_at": "_created_at",
        "first_written_at": "_created_at",
        "first_batch_id": "batch_id",
        "write_count": "1L",
    }
    # A plain equality would become a second join key and reshuffle rows already partitioned by batch.
    is_same_sheet = (
        "sheet_idx - _sheet_idx = 0"
        if reads_one_sheet(table.feeds)
        else "sheet_idx = _sheet_idx"
    )
    return (
        rows.join(sheets_df, "batch_id")
        .filter(is_same_sheet)
        .filter(
            f"{is_period_retained(table.period, '_kept') if table.claims_periods else 'true'} AND NOT {MISSING_KEY}"
        )
        .selectExpr(
            *[
                f"{metadata_exprs.get(name, f'`{name}`')} AS `{name}`"
                for name in table.stored_columns(linked=False)
            ]
        )
    )


def link_table(
    tx: Transaction, archive: Archive, table: Table, changed: Mapping[str, set[str]]
) -> None:
    """Recompute a linked table for the company groups where it or one of its lookup tables has changed."""
    changed_groups = {
        group
        for name in (table.name, *table.link.looks_up)
        for group in changed.get(name, ())
    }
    if not changed_groups or table.loaded_name not in tx:
        return

    def read_changed_groups(name: str) -> DataFrame:
        if name not in tx:
            return no_rows(tx.spark, archive.tables[name].schema())
        return tx.read(name, prune_partitions(tx, name, changed_groups))

    linked_df = table.link.apply(
        read_changed_groups(table.loaded_name), read_changed_groups, archive.config
    )
    partitions_to_rewrite = prune_partitions(tx, table.name, changed_groups)
    save = partial(
        _save_partitioned,
        tx,
        table,
        table.name,
        linked_df.select(*table.stored_columns()),
        partitions_to_rewrite,
    )
    run_concurrently(tx.spark, [save, partial(_store_warnings, tx, table, linked_df)])


def _store_warnings(tx: Transaction, table: Table, linked: DataFrame) -> None:
    if WARNING in linked.columns:
        group_cols = aliased_columns(
            target_table=literal(table.name), warning=WARNING, loaded_at=literal(tx.now)
        )
        grouped_warnings = linked.filter(f"{WARNING} IS NOT NULL").groupBy(
            "company_id", "batch_id", *group_cols
        )
        warnings_df = tx.write(
            LINK_WARNINGS, grouped_warnings.agg(*aliased_columns(row_count="count(*)"))
        )
        count, example = warnings_df.selectExpr("count(*)", "min(warning)").first()
        if count:
            log.warning(
                "%s: %d warnings such as %r (all in %s)",
                table.name,
                count,
                example,
                LINK_WARNINGS,
            )

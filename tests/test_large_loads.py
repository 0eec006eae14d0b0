"""Test the scans, shuffles and sorts in the query plans that validations and loads use for large datasets."""

import re
from dataclasses import replace

import pytest

from finsheet import Config, Feed, Field, Sheet, Workspace
from finsheet.jobs.retry import retry_failed_batches
from finsheet.jobs.star_schema import rebuild_warehouse
from finsheet.reports.inspection import build_validation_report
from finsheet.reports.load_checks import control_total_check
from finsheet.sources.warehouse import Transaction
from tests.builders import make_sheet_rows
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

FIELDS = (Field("Day", "posting_date", "date"), Field("Note", "note", "text"))
FEED_NAMES = ["notes", "memos", "calls", "visits"]
FEEDS = tuple(
    Feed(
        name, f"{name}.xlsx", "notes", (Sheet("index_0", 1),), FIELDS, load_mode="range"
    )
    for name in FEED_NAMES
)

AMOUNT_FIELDS = (
    FIELDS[0],
    Field("Note", "description", "text"),
    Field("Debit", "debit_amount", "numeric(18,2)"),
)
LEDGER_CONFIG = Config(tuple(replace(feed, fields=AMOUNT_FIELDS) for feed in FEEDS))


def notes(*rows, header="Note"):
    return make_sheet_rows(1, ["Day", header], *rows)


def make_debit_sheet(*rows):
    return make_sheet_rows(1, ["Day", "Note", "Debit"], *rows)


def get_normalized_plan(df):
    return re.sub(r"#\w+", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan and input files of every DataFrame that a transaction stages or saves."""
    writes = []
    original_stage = Transaction.stage
    original_save = Transaction.save

    def record_write(df):
        writes.append((get_normalized_plan(df), " ".join(df.inputFiles())))
        return df

    monkeypatch.setattr(
        Transaction,
        "stage",
        lambda tx, df, **options: original_stage(tx, record_write(df), **options),
    )
    monkeypatch.setattr(
        Transaction,
        "save",
        lambda tx, name, df, *args, **kwargs: original_save(
            tx, name, record_write(df), *args, **kwargs
        ),
    )
    return writes


def test_retry_scans_archive_once_per_load_and_avoids_sort_merge_semi_join(
    spark, inputs, warehouse_dir, written
):
    for i, name in enumerate(FEED_NAMES):
        inputs.add_batch(1 + i, name, notes(["1/1/2026", "retried"]), status="failed")
        inputs.add_batch(
            11 + i, name, notes(["1/1/2026", "replaced"], ["2/1/2026", "stays"])
        )
    inputs.add_batch(9, "notes", notes(["2/1/2026", "never written"]))
    report_df = retry_failed_batches(
        spark, inputs.path, warehouse_dir=warehouse_dir, config=Config(FEEDS)
    )
    assert_same_rows(
        report_df.select("outcome", "rows_loaded", "table_rows"),
        [("success", 1, 8)] * 4,
    )
    table_df = Workspace(spark, inputs.path, warehouse_dir).warehouse.read("notes")
    assert_same_rows(table_df.groupBy("note").count(), [("retried", 4), ("stays", 4)])

    plans = "".join(plan for plan, _ in written)
    assert sum("sheet_rows.parquet" in files for _, files in written) == 2
    assert not re.search("SortMergeJoin.*LeftSemi", plans)
    assert "hashpartitioning(batch_id, sheet_idx, 8)" not in plans


def test_sheet_validation_detects_missing_headers_without_sorting_data_rows(
    spark, inputs
):
    inputs.add_batch(
        1, "notes", notes(*(["1/1/2026", f"note {i}"] for i in range(100)))
    )
    inputs.add_batch(2, "notes", notes(["1/1/2026", "a"], header="Remark"))
    inputs.add_batch(3, "notes", make_sheet_rows(5, ["Day", "Note"]))
    inputs.add_batch(4, "notes", {}, make_sheet_rows(5, ["elsewhere"]))
    report_df = build_validation_report(
        Workspace(spark, inputs.path, config=Config(FEEDS)).archive()
    )
    expected = [
        (1, "ok", "", None, None),
        (2, "missing_columns", "Note", None, "Day|Remark"),
        (3, "missing_columns", "Day|Note", None, ""),
        (4, "missing_sheet", "Day|Note", "Sheet1", None),
    ]
    found_exprs = [
        "array_join(found_sheets, '|') AS sheets",
        "array_join(found_headers, '|') AS headers",
    ]
    assert_same_rows(
        report_df.selectExpr("batch_id", "verdict", "missing_headers", *found_exprs),
        expected,
    )
    (scan_stage,) = [
        stage
        for stage in get_normalized_plan(report_df).split("Exchange")
        if re.search(r"FileScan[^\]]*cells", stage)
    ]
    assert "Sort" not in scan_stage
    assert "HashAggregate" in scan_stage


def test_partitioning_archive_by_feed_avoids_sort_and_restores_session_config(
    spark, inputs, tmp_path
):
    for batch_id, name in enumerate(FEED_NAMES * 2, 1):
        inputs.add_batch(batch_id, name, notes(["1/1/2026", "a"]))
    archive = Workspace(spark, inputs.path, config=Config(FEEDS)).archive()
    plans = []

    def stage(df, partition_by):
        df.write.saveAsTable(
            "split_by_feed", partitionBy=partition_by, path=str(tmp_path / "split")
        )
        plans.append(
            spark.sql(
                "EXPLAIN INSERT INTO split_by_feed BY NAME SELECT * FROM {rows}",
                rows=df,
            ).first()[0]
        )
        return spark.table("split_by_feed")

    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    partitioned_archive = archive.sorted_by_feed(FEEDS, stage)
    assert_same_rows(
        partitioned_archive.sheet_rows.groupBy("feed").count(),
        [(name, 4) for name in FEED_NAMES],
    )
    assert "WriteFiles" in plans[0]
    assert "Sort" not in plans[0]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_control_totals_scan_archive_once_for_all_ledgers(
    spark, inputs, warehouse_dir, written
):
    for batch_id, name in enumerate(FEED_NAMES, 1):
        inputs.add_batch(
            batch_id,
            name,
            make_debit_sheet(
                ["1/1/2026", "a", "2"], ["Tổng cộng", None, str(batch_id)]
            ),
        )
    report_df = control_total_check(
        spark, inputs.path, warehouse_dir=warehouse_dir, config=LEDGER_CONFIG
    )
    assert_same_rows(
        report_df.select("feed", "difference"), zip(FEED_NAMES, [1, 0, -1, -2])
    )
    assert [
        plan.count("FileScan")
        for plan, files in written
        if "sheet_rows.parquet" in files
    ] == [1]
    assert "sheet_rows.parquet" not in " ".join(report_df.inputFiles())
    assert (
        Workspace(spark, inputs.path, warehouse_dir).warehouse.snapshot().version == 0
    )


def test_control_totals_handle_duplicate_blank_and_mislabeled_rows(spark, inputs):
    # The malformed exports below are synthetic test data.
    detail_row = ["1/1/2026", "a", "2"]
    total_row = [None, " tổng cộng ", "2"]

    def add_rows(batch_id, feed, rows, sheet_idx=0):
        sheet_metadata = {
            "batch_id": batch_id,
            "company_id": 1,
            "feed": feed,
            "sheet_idx": sheet_idx,
            "sheet_name": "Sheet0",
        }
        inputs.add(
            "sheet_rows",
            (
                {**sheet_metadata, "row_no": row_no, "cells": cells}
                for row_no, cells in rows.items()
            ),
        )

    inputs.add_batch(1, "notes", make_debit_sheet(detail_row, total_row))
    add_rows(1, "notes", make_debit_sheet(detail_row, total_row))
    inputs.add_batch(
        2,
        "memos",
        make_debit_sheet(["1/1/2026", "Tổng cộng", "5"], [None, "undated", None], None),
    )
    inputs.add_batch(3, "calls", make_debit_sheet())
    inputs.add_batch(4, "calls", make_debit_sheet(total_row), company_id=None)
    inputs.add_batch(
        5, "calls", make_debit_sheet(detail_row, [None, "Tổng cộng", "unreadable"])
    )
    inputs.add_batch(6, "visits", make_debit_sheet(detail_row))
    add_rows(6, "visits", make_debit_sheet(total_row), sheet_idx=None)
    inputs.add_batch(
        7, "notes", make_debit_sheet(detail_row, total_row), status="failed"
    )
    inputs.add_batch(8, "notes", notes(detail_row))
    add_rows(8, "memos", make_debit_sheet(detail_row, total_row))
    add_rows(9, "notes", make_debit_sheet(detail_row, total_row))
    config = LEDGER_CONFIG.with_feed(
        replace(LEDGER_CONFIG.feed("visits"), all_sheets=True)
    )
    report_df = control_total_check(spark, inputs.path, config=config)
    expected = [
        (1, 2, 4, 4, "balanced"),
        (2, 2, 5, None, "no_total"),
        (3, 0, 0, None, "no_total"),
        (4, 0, 0, 2, "differs"),
        (5, 1, 2, None, "no_total"),
        (6, 2, 4, 2, "differs"),
    ]
    assert_same_rows(
        report_df.select(
            "batch_id", "line_count", "line_total", "printed_total", "verdict"
        ),
        expected,
    )


def test_retry_batch_lookups_prune_partitions_by_target_table(
    spark, inputs, warehouse_dir, written
):
    config = Config(tuple(replace(feed, target_table=feed.name) for feed in FEEDS))
    for i, name in enumerate(FEED_NAMES):
        inputs.add_batch(
            1 + i,
            name,
            notes(["1/1/2026", "replaced"], ["2/1/2026", None], [None, "undated"]),
        )
    inputs.add_batch(
        11,
        "notes",
        notes(["1/1/2026", "twice"], ["1/1/2026", "twice"]),
        status="failed",
    )
    inputs.add_batch(12, "memos", notes([None, "undated"]), status="failed")
    inputs.add_batch(13, "calls", notes(), status="failed")
    inputs.add_batch(14, "visits")
    inputs.add_batch(15, "visits", company_id=None)
    report_df = retry_failed_batches(
        spark, inputs.path, warehouse_dir=warehouse_dir, config=config
    )
    expected = [
        ("notes", "success", 2, 4),
        ("memos", "no_date", 0, 3),
        ("calls", "success", 0, 3),
    ]
    expected += [("visits", "invalid", 0, 3), ("visits", "invalid", 0, 0)]
    assert_same_rows(
        report_df.select("target_table", "outcome", "rows_loaded", "table_rows"),
        expected,
    )

    plans = "".join(plan for plan, _ in written)
    partition_filters = re.findall(
        r"FileScan parquet \[[^\]]*kept.*PartitionFilters: \[([^\]]*)", plans
    )
    assert partition_filters
    assert all("target_table = " in predicate for predicate in partition_filters)


def test_rebuild_reads_sheets_once_for_feed_with_overlapping_batches(
    spark, inputs, tmp_path, written, monkeypatch
):
    config = Config((replace(FEEDS[0], all_sheets=True), *FEEDS[1:]))
    for i, name in enumerate(FEED_NAMES):
        inputs.add_batch(
            1 + i,
            name,
            notes(["1/1/2026", "replaced"], [None, "undated"]),
            notes(["5/1/2026", "far"]),
        )
        inputs.add_batch(11 + i, name, notes(["2/1/2026", "never written"]))
        inputs.add_batch(
            21 + i, name, notes(["1/1/2026", None], None, ["2/1/2026", "stays"])
        )
    # Synthetic malformed batches: one that is empty, one with a null company_id, and one with a duplicate row.
    inputs.add_batch(31, "notes", notes())
    inputs.add_batch(32, "notes", notes(["1/1/2026", "no company"]), company_id=None)
    sheet_metadata = {
        "batch_id": 22,
        "company_id": 1,
        "feed": "memos",
        "sheet_idx": 0,
        "sheet_name": "Sheet0",
    }
    inputs.add(
        "sheet_rows", [{**sheet_metadata, "row_no": 4, "cells": ["2/1/2026", "stays"]}]
    )

    def run_rebuild(dir_name):
        written.clear()
        report_df = rebuild_warehouse(
            spark, inputs.path, warehouse_dir=str(tmp_path / dir_name), config=config
        )
        assert_same_rows(
            report_df, [(1, "notes", 14, 8, 24), (None, "notes", 1, 1, 32)]
        )
        return Workspace(spark, inputs.path, str(tmp_path / dir_name)).warehouse

    uncached_warehouse = run_rebuild("twice")
    initial_persisted_rdds = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr("finsheet.plans.loader.HELD_FROM", 0)
    cached_warehouse = run_rebuild("once")
    for table in ("notes", "load_results"):
        assert_same_rows(
            cached_warehouse.read(table).drop("loaded_at"),
            uncached_warehouse.read(table).drop("loaded_at").collect(),
        )
    (write_plan,) = [plan for plan, _ in written if "AS row_key" in plan]
    assert re.findall(r"InMemoryRelation.*StorageLevel\((.*)\)", write_plan) == [
        "disk, 1 replicas"
    ] * len(FEED_NAMES)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_persisted_rdds

"""Tests for loading landing files into tables and maintaining the control tables."""

import os
from datetime import date
from functools import partial

import pytest

from finsheet import LandingFolder, Workspace
from finsheet.jobs import exports, housekeeping, refresh
from finsheet.plans.uploads import INTERNAL_ID_BASE
from finsheet.reports import inspection
from tests.brute_force import jobs
from tests.builders import make_sheet_rows, make_list_sheet, make_timestamp, workbook
from tests.compare import assert_same_rows, collect_tuples

FEED, FILE = "dim_warehouse", "Danh_sach_kho.xlsx"
FIRST, SECOND, THIRD = range(INTERNAL_ID_BASE + 1, INTERNAL_ID_BASE + 4)


def depots(*codes):
    return workbook(make_list_sheet(FEED, *([code] for code in codes)))


@pytest.fixture
def work(spark, inputs, warehouse_dir):
    return Workspace(spark, inputs.path, warehouse_dir)


@pytest.fixture
def run(spark, inputs, warehouse_dir):
    return lambda job, **options: job(
        spark, inputs.path, warehouse_dir=warehouse_dir, **options
    )


def test_upload_assigns_unique_ids_and_paths_and_is_idempotent(work, inputs, run):
    inputs.add_batch(5, "dim_bank", make_list_sheet("dim_bank"))
    inputs.add("load_log", [{"log_id": 1, "batch_id": 8}])
    # The financial statement file contains dummy bytes, not a valid workbook.
    contents = {"Danh_sach_kho (2).xlsx": depots("A"), FILE: depots("B")}
    contents |= {"B01_DN.xlsx": b"\x00\xff", "~$B01_DN.xlsx": b""}
    for day, (name, content) in enumerate([*contents.items()] * 2):
        inputs.add_file(name, content, day=10 + day % 4)
    assert {row.change_kind for row in run(refresh.upload_changed_files).collect()} == {
        "new"
    }
    assert {row.change_kind for row in run(refresh.upload_changed_files).collect()} == {
        "unchanged"
    }

    archived = work.warehouse.read("archived_files").orderBy("batch_id").collect()
    feeds = [FEED, FEED, "dim_report_item_b01", "fact_balance_sheet"]
    assert [(row.batch_id, row.feed) for row in archived] == list(
        enumerate(feeds, FIRST)
    )
    assert [row.file_bytes for row in archived] == [
        depots("A"),
        depots("B"),
        b"\x00\xff",
        b"\x00\xff",
    ]
    assert len({row.raw_path for row in archived}) == 4
    expected = [
        (5, "old/5.xlsx", "loaded"),
        *((row.batch_id, row.raw_path, "uploaded") for row in archived),
    ]
    assert_same_rows(
        work.control("batch_registry").select("batch_id", "raw_path", "status"),
        expected,
    )


def test_interrupted_refresh_resumes_on_next_run(work, inputs, run, stopped):
    inputs.add_file(FILE, depots("A", "B"), day=1)
    # Deliberately truncate the workbook so that it is unreadable.
    inputs.add_file(FILE, depots("C")[:99], day=1, company_id=2)
    stopped(partial(run, refresh.scheduled_refresh), commits=1)
    assert FEED not in work.warehouse.snapshot()

    outcomes = run(refresh.scheduled_refresh).select(
        "company_id", "outcome", "rows_loaded"
    )
    assert_same_rows(outcomes, [(1, "success", 2), (2, "failed", 0)])
    assert {row.outcome for row in run(refresh.scheduled_refresh).collect()} == {
        "skipped"
    }
    snapshot = work.warehouse.snapshot()
    assert_same_rows(
        snapshot.read(FEED).select("row_key", "warehouse_code"), [(1, "A"), (2, "B")]
    )
    assert_same_rows(
        snapshot.read("batch_registry").select("batch_id", "status"),
        [(FIRST, "loaded"), (SECOND, "failed")],
    )
    assert_same_rows(
        snapshot.read("batch_sheets").select("status", "rows_loaded"),
        [("loaded", 2), ("failed", 0)],
    )
    errors = snapshot.read("load_log").selectExpr("log_id", "left(error_msg, 23)")
    assert_same_rows(errors, [(FIRST, None), (SECOND, "not a readable workbook")])
    summary = snapshot.read("refresh_summary").select(
        "success_count", "skipped_count", "failed_count", "total_rows"
    )
    assert_same_rows(summary, [(1, 0, 1, 2), (0, 2, 0, 0)])


def test_forced_reload_processes_each_request_and_file_once(work, inputs, run):
    inputs.add_file(FILE, depots("A"), day=1)
    inputs.add_file(
        "Danh_sach_ngan_hang.xlsx", workbook(make_list_sheet("dim_bank", ["VD"])), day=1
    )
    request = {
        "company_id": 1,
        "request_kind": "reload",
        "feeds": [FEED, FEED, "unknown"],
    }
    inputs.add(
        "run_requests",
        [{**request, "request_id": request_id} for request_id in (1, 1, 2)],
    )
    run(refresh.forced_reload)
    inputs.add("run_requests", [{**request, "request_id": 3}])
    assert_same_rows(
        run(refresh.forced_reload).select("request_id", "unchanged"),
        [(1, False), (2, False), (3, True)],
    )
    assert work.control("batch_registry").count() == 2
    assert not work.warehouse.snapshot().partitions("dim_bank")


def test_retention_purge_preserves_shared_files_and_loaded_rows(work, inputs, run):
    inputs.add_batch(1, FEED, make_list_sheet(FEED, ["A"]))
    inputs.add_batch(2, FEED, make_list_sheet(FEED, ["B"]))
    shared_file_batch = {
        **work.control("batch_registry").filter("batch_id = 1").first().asDict(),
        "batch_id": 3,
        "company_id": 2,
    }
    inputs.add("batch_registry", [shared_file_batch])
    inputs.add(
        "batch_sheets",
        [{"batch_id": batch_id, "sheet_label": "index_0"} for batch_id in (1, 2, 3)],
    )
    inputs.add_file("Danh_sach_kho 1.xlsx", depots("C"), day=8)
    inputs.add_file("Danh_sach_kho 2.xlsx", depots(), day=9)
    run(refresh.scheduled_refresh)

    purged = (
        run(housekeeping.retention_purge, keep=1)
        .filter("purged")
        .select("batch_id", "delete_file")
    )
    assert_same_rows(purged, [(1, False), (2, True), (FIRST, True)])
    assert run(housekeeping.retention_purge, keep=1).filter("purged").isEmpty()
    snapshot = work.warehouse.snapshot()
    retained_ids = {
        "batch_registry": {3, SECOND},
        "batch_sheets": {3, SECOND},
        FEED: {FIRST},
    }
    retained_ids |= {"archived_files": {SECOND}, "archived_rows": {SECOND}}
    assert {
        name: {row.batch_id for row in snapshot.read(name).collect()}
        for name in retained_ids
    } == retained_ids
    assert snapshot.read("paths_to_delete").count() == 2

    inputs.add_batch(
        4, FEED, make_list_sheet(FEED, ["D"]), company_id=3, status="uploaded"
    )
    assert_same_rows(
        run(refresh.load_pending_batches).select("batch_id", "rows_loaded"), [(4, 1)]
    )
    statuses = work.control("batch_registry").select("batch_id", "status")
    assert_same_rows(statuses, [(3, "loaded"), (4, "loaded"), (SECOND, "loaded")])
    assert set(snapshot.read("batch_registry").inputFiles()) < set(
        work.warehouse.read("batch_registry").inputFiles()
    )


def test_purged_files_are_not_reingested_and_seen_files_are_not_reread(
    work, run, tmp_path
):
    (tmp_path / "drop").mkdir()
    files = [tmp_path / f"drop/Danh_sach_kho {n}.xlsx" for n in range(1, 14)]
    for n, file in enumerate(files, 1):
        file.write_bytes(depots(f"K{n}"))
        os.utime(file, (n, n * 86400))
    refresh_folder = partial(
        run,
        refresh.scheduled_refresh,
        landing=LandingFolder(str(tmp_path / "drop"), 1),
        keep=12,
    )
    assert_same_rows(refresh_folder().select("outcome"), [("success",)] * 13)
    assert work.control("batch_registry").count() == 12
    hashes = collect_tuples(
        work.warehouse.read("last_upload").select("file_path", "file_md5")
    )

    # Deliberately corrupt the file but keep its mtime and size, so only reading it would detect the change.
    files[0].write_bytes(bytes(files[0].stat().st_size))
    os.utime(files[0], (1, 86400))
    assert_same_rows(refresh_folder().select("outcome"), [("skipped",)] * 13)
    assert_same_rows(
        work.warehouse.read("last_upload").select("file_path", "file_md5"), hashes
    )
    assert_same_rows(work.warehouse.read(FEED).select("warehouse_code"), [("K13",)])


def test_sheet_status_upsert_is_idempotent(spark, source, warehouse_dir):
    upsert = partial(
        housekeeping.sheet_status_upsert,
        spark,
        source.folder,
        warehouse_dir=warehouse_dir,
    )
    first_result = upsert().collect()
    assert_same_rows(
        upsert(), [{**row.asDict(), "change_kind": "kept"} for row in first_result]
    )
    statuses = {entry["batch_id"]: entry["status"] for entry in source.registry}
    statuses.update({row.batch_id: row.batch_status for row in first_result})
    registry = Workspace(spark, source.folder, warehouse_dir).control("batch_registry")
    assert_same_rows(registry.select("batch_id", "status"), statuses.items())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_extracts_resume_from_stored_bookmarks(work, inputs, source, run, stopped):
    inputs.add("stored_ledger", source["stored_ledger"])
    inputs.add(
        "export_requests",
        [
            row
            for row in source["export_requests"]
            if row["requested_at"] < make_timestamp(70)
        ],
    )
    run(exports.bookmark_extract)
    inputs.add(
        "export_requests",
        [
            row
            for row in source["export_requests"]
            if row["requested_at"] >= make_timestamp(70)
        ],
    )
    bookmarks = collect_tuples(work.warehouse.read("export_bookmarks"))
    stopped(partial(run, exports.bookmark_extract))
    assert_same_rows(work.warehouse.read("export_bookmarks"), bookmarks)

    windows = list(jobs.bookmark_extract(source))
    assert_same_rows(run(exports.bookmark_extract), windows)
    assert_same_rows(run(exports.export_windows), jobs.export_windows(source))
    lines = {line["row_key"]: line for window in windows for line in window["lines"]}
    assert_same_rows(work.warehouse.read("extracted_lines"), lines.values())
    final_bookmarks = {
        window["company_id"]: window["bookmark_after"] for window in windows
    }
    assert (
        bookmarks
        and dict(collect_tuples(work.warehouse.read("export_bookmarks")))
        == final_bookmarks
    )


def test_validation_and_dry_run_report_without_writing_to_warehouse(
    spark, work, inputs, run, tmp_path, caplog
):
    caplog.set_level("INFO", "finsheet")
    inputs.add_batch(1, FEED, make_list_sheet(FEED, *([code] for code in "ABCD")))
    inputs.add_batch(
        2,
        FEED,
        make_sheet_rows(3, ["Mã kho", " Tên "], ["A"]),
        company_id=2,
        status="failed",
    )
    inputs.add_batch(3, "fact_loan", Notes=make_sheet_rows(1, ["x"]))
    run(inspection.validate_sheet_columns, report_dir=str(tmp_path / "report"))
    report = spark.read.parquet(str(tmp_path / "report")).select(
        "verdict", "found_sheets", "found_headers"
    )
    expected = [
        ("ok", None, None),
        ("missing_columns", None, ["Mã kho", "Tên"]),
        ("missing_sheet", ["Notes"], None),
    ]
    assert_same_rows(report, expected)
    preview = inspection.dry_run(work, FEED, rows=2).select(
        "is_valid", "row_count", "line_no", "warehouse_code"
    )
    assert_same_rows(
        preview, [(True, 4, 1, "A"), (True, 4, 2, "B"), (False, 0, 0, None)]
    )
    assert f"CREATE TABLE IF NOT EXISTS {FEED}" in caplog.text
    assert not (tmp_path / "warehouse").exists()

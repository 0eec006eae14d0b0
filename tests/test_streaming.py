"""Tests that streaming results are independent of micro-batch boundaries, arrival order, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import duckdb
import pytest

from finsheet import LandingFolder, Warehouse, Workspace, duckdb_sql
from finsheet.jobs.refresh import scheduled_refresh, upload_changed_files
from finsheet.plans.uploads import INTERNAL_ID_BASE
from finsheet.streaming import loads, monitors
from finsheet.streaming.runner import Pace
from tests.brute_force import jobs
from tests.builders import make_list_sheet, make_timestamp, workbook
from tests.compare import assert_same_rows, collect_tuples

MONITORS = [
    monitors.stream_batch_status,
    monitors.stream_daily_load_counts,
    monitors.stream_load_sessions,
    monitors.stream_upload_to_load,
]


def shuffle_and_split(rows, num_chunks):
    rows = random.Random(4).sample(rows, len(rows))
    return [rows[i::num_chunks] for i in range(num_chunks)]


@pytest.mark.parametrize("monitor", MONITORS, ids=lambda monitor: monitor.__name__)
def test_monitors_resume_without_data_loss_or_duplicates(
    spark, inputs, source, warehouse_dir, stopped, monitor
):
    run = partial(
        monitor,
        spark,
        inputs.path,
        Pace(files_per_trigger=1),
        warehouse_dir=warehouse_dir,
    )
    log_chunks = shuffle_and_split(source["load_log"], 3)
    registry_chunks = shuffle_and_split(source.registry, 2)
    assert run().isEmpty()
    inputs.add("load_log", log_chunks[0])
    inputs.add("batch_registry", registry_chunks[0])
    stopped(run)
    stopped(run, after_commit=True)
    inputs.add("load_log", log_chunks[1])
    inputs.add("load_log", log_chunks[2])
    inputs.add("batch_registry", registry_chunks[1])

    conn = duckdb.connect()
    for table in ("load_log", "batch_registry"):
        conn.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{source.folder}/{table}.parquet')"
        )
    result = run()
    assert_same_rows(
        result, conn.sql(duckdb_sql.statements()[monitor.__name__]).fetchall()
    )
    if "overdue" in result.columns:
        assert_same_rows(
            Warehouse(spark, warehouse_dir).read("overdue_batches"),
            collect_tuples(result.filter("overdue")),
        )


def test_late_event_merges_two_sessions_without_rewriting_others(
    spark, inputs, warehouse_dir
):
    def add_entries(*minutes):
        times = [
            make_timestamp(1).replace(hour=minute // 60, minute=minute % 60)
            for minute in minutes
        ]
        inputs.add(
            "load_log",
            (
                {"company_id": 1, "status": "success", "finished_at": time}
                for time in times
            ),
        )
        return monitors.stream_load_sessions(
            spark, inputs.path, warehouse_dir=warehouse_dir
        ).select("attempt_count")

    assert_same_rows(add_entries(0, 60, 60, 91), [(1,), (2,), (1,)])
    assert_same_rows(add_entries(30, 300), [(4,), (1,), (1,)])
    ((_, latest_path),) = (
        Warehouse(spark, warehouse_dir).snapshot().partitions("load_sessions").values()
    )
    written = spark.read.parquet(f"{warehouse_dir}/{latest_path}").selectExpr(
        "hour(first_at) * 60 + minute(first_at) AS at"
    )
    assert_same_rows(written, [(0,), (60,), (300,)])
    assert_same_rows(add_entries(280), [(4,), (1,), (2,)])


@pytest.mark.parametrize("name", ["stream_purchase_loads", "stream_current_loans"])
def test_load_order_takes_precedence_over_arrival_order(
    spark, inputs, source, warehouse_dir, stopped, name
):
    run = partial(getattr(loads, name), spark, inputs.path, warehouse_dir=warehouse_dir)
    first_chunk, second_chunk = shuffle_and_split(source.registry, 2)
    inputs.add("sheet_rows", source["sheet_rows"])
    inputs.add("batch_registry", first_chunk)
    stopped(run, after_commit=True)
    inputs.add("batch_registry", second_chunk)
    assert_same_rows(run(), getattr(jobs, name)(source))


def test_ingest_reloads_reverted_content_but_skips_unchanged_content(
    spark, inputs, warehouse_dir
):
    def ingest_versions(*versions):
        for day, code in versions:
            inputs.add_file(
                "Danh_sach_kho.xlsx",
                workbook(make_list_sheet("dim_warehouse", [code])),
                day,
            )
        ingested = loads.stream_landing_ingest(
            spark, inputs.path, warehouse_dir=warehouse_dir
        )
        return sorted(row.modified_at.day for row in ingested.collect())

    assert ingest_versions((1, "A"), (2, "A"), (3, "B"), (3, "B")) == [1, 3]
    assert ingest_versions((2, "A"), (4, "B"), (5, "A")) == [1, 3, 5]
    table = Warehouse(spark, warehouse_dir).read("dim_warehouse")
    assert_same_rows(
        table.select("batch_id", "warehouse_code"), [(INTERNAL_ID_BASE + 3, "A")]
    )


def test_stream_and_upload_do_not_overwrite_each_other_with_stale_data(
    spark, inputs, warehouse_dir
):
    for day, (name, code) in enumerate([("old", "A"), ("new", "B"), ("new", "C")], 1):
        inputs.add_file(
            f"Danh_sach_kho {name}.xlsx",
            workbook(make_list_sheet("dim_warehouse", [code])),
            day,
        )
    upload = partial(
        upload_changed_files, spark, inputs.path, warehouse_dir=warehouse_dir
    )
    upload()
    loads.stream_landing_ingest(spark, inputs.path, warehouse_dir=warehouse_dir)
    assert_same_rows(
        Warehouse(spark, warehouse_dir).read("dim_warehouse").select("warehouse_code"),
        ["C"],
    )
    assert_same_rows(upload().select("change_kind"), [("unchanged",)] * 2)


def test_watched_folder_ingests_every_workbook_version_regardless_of_age(
    spark, inputs, tmp_path, warehouse_dir
):
    file = tmp_path / "drop/c3/_2026/Danh_sach_kho bản 1.xlsx"
    file.parent.mkdir(parents=True)
    settings = {
        "warehouse_dir": warehouse_dir,
        "landing": LandingFolder(str(tmp_path / "drop")),
    }
    for days_old, codes in ((0, "A"), (30, "BC")):
        file.write_bytes(workbook(make_list_sheet("dim_warehouse", *map(list, codes))))
        os.utime(file, (0, time.time() - days_old * 86400))
        ingested = loads.stream_landing_ingest(spark, inputs.path, **settings)
    actual = ingested.selectExpr(
        "substring_index(file_path, '/', -1)", "company_id", "outcome", "rows_loaded"
    )
    assert_same_rows(
        actual, [(file.name, 3, "success", 1), (file.name, 3, "success", 2)]
    )
    assert_same_rows(
        Warehouse(spark, warehouse_dir).read("dim_warehouse").select("warehouse_code"),
        ["B", "C"],
    )


def test_streams_consume_uploads_and_loads_from_their_own_warehouse(
    spark, inputs, warehouse_dir
):
    inputs.add_file(
        "Danh_sach_kho.xlsx", workbook(make_list_sheet("dim_warehouse", ["A"])), day=1
    )
    scheduled_refresh(
        spark, inputs.path, feeds=["dim_warehouse"], warehouse_dir=warehouse_dir
    )
    for monitor in MONITORS:
        (row,) = monitor(spark, inputs.path, warehouse_dir=warehouse_dir).collect()
        assert (
            not row.overdue
            if "overdue" in row
            else (row.attempt_count, row.rows_loaded) == (1, 1)
        )

    inputs.add_file(
        "Danh_sach_kho.xlsx", workbook(make_list_sheet("dim_warehouse", ["B"])), day=2
    )
    upload_changed_files(spark, inputs.path, warehouse_dir=warehouse_dir)
    loaded = loads.follow_registry(
        Workspace(spark, inputs.path, warehouse_dir), "dim_warehouse"
    )
    assert_same_rows(loaded.select("warehouse_code"), ["B"])
    latencies = monitors.stream_upload_to_load(
        spark, inputs.path, warehouse_dir=warehouse_dir
    )
    assert_same_rows(
        latencies.select("batch_id", "overdue"),
        [(INTERNAL_ID_BASE + 1, False), (INTERNAL_ID_BASE + 2, True)],
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, inputs, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    deadline = time.monotonic() + 300
    run = partial(
        monitors.stream_daily_load_counts,
        spark,
        inputs.path,
        warehouse_dir=warehouse_dir,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, Pace(poll_every="1 second"))
        for version in (1, 2):
            inputs.add(
                "load_log",
                [
                    {
                        "feed": "dim_bank",
                        "status": "error",
                        "finished_at": make_timestamp(1),
                    }
                ],
            )
            while (
                warehouse.snapshot().version < version
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        assert_same_rows(
            future.result().select("attempt_count", "error_count"), [(2, 2)]
        )

"""Test incremental loads into a single warehouse: late-arriving batches, reruns, interruptions and load results."""

import random
from dataclasses import replace
from datetime import date

import pytest

from finsheet import Warehouse, Workspace
from finsheet.jobs import customers, ledger, star_schema
from tests.brute_force import jobs
from tests.brute_force.source import Source
from tests.builders import (
    make_sheet_rows,
    make_ledger_sheet,
    make_list_sheet,
    make_timestamp,
)
from tests.compare import assert_same_rows, collect_tuples

CASH = "fact_cashflow"
CUSTOMERS = "dim_partner_khach_hang"
SUPPLIERS = "dim_partner_nha_cung_cap"


@pytest.fixture
def work(spark, inputs, warehouse_dir):
    return Workspace(spark, inputs.path, warehouse_dir)


def test_range_load_overwrites_entire_date_range_and_keeps_undated_rows(work, inputs):
    account_heading = ["Tài khoản: 1111a - Tiền mặt"]
    initial_rows = [
        ["1/5/2026", "may"],
        ["1/6/2026", "before"],
        ["6/6/2026", "inside"],
        ["soon", "undated"],
    ]
    inputs.add_batch(
        1, CASH, make_ledger_sheet(account_heading, *initial_rows, ["Cộng", None, "9"])
    )
    (may_partition,) = [
        item
        for item in work.load([CASH]).partitions(CASH).items()
        if item[0].endswith("2026-05")
    ]
    inputs.add_batch(
        2,
        CASH,
        make_ledger_sheet(["5/6/2026", "first"]),
        make_ledger_sheet(account_heading, ["7/6/2026", "last"]),
    )
    snapshot = work.load([CASH])
    expected = [
        (1, 1, "1111A", "may"),
        (2, 2, "1111A", "before"),
        (4, 4, "1111A", "undated"),
    ]
    expected += [(5, 1, None, "first"), (6, 1, "1111A", "last")]
    assert_same_rows(
        snapshot.read(CASH).select("row_key", "id", "account_no", "voucher_no"),
        expected,
    )
    assert may_partition in snapshot.partitions(CASH).items()
    assert work.load([CASH]).version == snapshot.version


@pytest.mark.usefixtures("as_on_a_cluster")
def test_incremental_loads_handle_out_of_order_batches(work, inputs, source):
    feeds = [CASH, "fact_inventory_balance", "fact_balance_sheet", CUSTOMERS, SUPPLIERS]
    inputs.add("sheet_rows", source["sheet_rows"])
    registry = random.Random(3).sample(source.registry, len(source.registry))
    for chunk_idx in range(3):
        inputs.add("batch_registry", registry[chunk_idx::3])
        snapshot = work.load(feeds)
    for name in [*feeds[:3], "dim_partner"]:
        table_df = snapshot.read(name)
        assert_same_rows(
            table_df.select("batch_id", "sheet_idx", "row_no"), source.table(name)
        )
        assert (
            table_df.select("company_id", "row_key").distinct().count()
            == table_df.count()
        )


def test_load_results_include_every_batch(work, inputs):
    inputs.add_batch(
        1,
        CASH,
        make_ledger_sheet(["1/6/2026", "a"], [None, "b"]),
        Notes=make_sheet_rows(1, ["read me"]),
    )
    inputs.add_batch(
        2,
        CASH,
        make_sheet_rows(8, ["Ngày hạch toán"]),
        make_ledger_sheet(["1/6/2026", "on a sound second sheet"]),
    )
    inputs.add_batch(3, CASH, make_ledger_sheet([None, "undated"]))
    inputs.add_batch(4, CASH)
    inputs.add_batch(5, CASH, make_ledger_sheet())
    snapshot = work.load([CASH])
    columns = [
        "batch_id",
        "reason",
        "left(error_msg, 16)",
        "rows_loaded",
        "undated_rows",
        "skipped_sheets",
    ]
    assert_same_rows(
        snapshot.read("load_results").selectExpr(*columns),
        [
            (1, None, None, 2, 1, ["Notes"]),
            (2, "invalid", "sheet index_0 la", 0, 0, []),
            (3, "no_date", "no row has a dat", 0, 1, []),
            (4, "invalid", "no sheet index_0", 0, 0, []),
            (5, None, None, 0, 0, []),
        ],
    )
    assert_same_rows(
        snapshot.read(CASH).select("voucher_no", "source_file"),
        [("a", "old/1.xlsx"), ("b", "old/1.xlsx")],
    )


def test_warns_on_missing_title_date_total_row_and_summary_sheet(work, inputs):
    inventory_sheet = make_sheet_rows(
        8,
        ["Mã kho", "Mã hàng", "Cuối kỳ"],
        [None, None, "Số lượng", "Giá trị"],
        ["K", "P", "1", "2"],
    )
    credit_limit_sheet = make_sheet_rows(
        1,
        ["STT", "NH", "Tổng HMTD", "Dư nợ gốc", "Số tiền còn được giải ngân"],
        ["1", "zv"],
    )
    inputs.add_batch(1, "fact_inventory_balance", inventory_sheet)
    inputs.add_batch(
        2, "fact_credit_limit_summary", **{"Theo dõi vay NH": credit_limit_sheet}
    )
    snapshot = work.load(["fact_inventory_balance", "fact_credit_limit_summary"])
    assert dict(
        collect_tuples(snapshot.read("load_results").select("batch_id", "warnings"))
    ) == {
        1: ["the title gives no date, the file date is used"],
        2: ["no total row ends the table of limits", "no sheet Tổng hợp"],
    }
    assert snapshot.read("fact_inventory_balance").first().snapshot_date == date(
        2026, 1, 1
    )


def test_late_arriving_bank_dimension_backfills_bank_code(work, inputs, caplog):
    inputs.add_batch(
        1,
        "dim_account_number",
        make_list_sheet("dim_account_number", ["01", "Ngân hàng TMCP Ví-Dụ"]),
    )
    assert star_schema.load_table(work, "dim_account_number").first().bank_code is None
    assert "no banks" in caplog.text
    inputs.add_batch(2, "dim_bank", make_list_sheet("dim_bank", ["VD", "VÍ DỤ"]))
    assert_same_rows(
        work.load(["dim_bank"]).read("dim_account_number").select("bank_code"),
        [("VD",)],
    )


def test_reloading_one_partner_feed_preserves_the_other(work, inputs):
    inputs.add_batch(1, CUSTOMERS, make_list_sheet(CUSTOMERS, ["A"], ["b "]))
    inputs.add_batch(2, SUPPLIERS, make_list_sheet(SUPPLIERS, ["B"], ["C"]))
    partners_df = (
        work.load(["partners"])
        .read("dim_partner")
        .select("partner_code", "partner_group")
    )
    assert_same_rows(
        partners_df,
        [
            ("A", "Khách hàng"),
            ("B", "Khách hàng / Nhà cung cấp"),
            ("C", "Nhà cung cấp"),
        ],
    )
    inputs.add_batch(3, SUPPLIERS, make_list_sheet(SUPPLIERS, ["C"]))
    partners_df = (
        work.load([SUPPLIERS])
        .read("dim_partner")
        .select("partner_code", "partner_group")
    )
    assert_same_rows(
        partners_df, [("A", "Khách hàng"), ("b ", "Khách hàng"), ("C", "Nhà cung cấp")]
    )


def test_loading_one_report_type_preserves_the_other(work, inputs):
    lines = [
        ["TÀI SẢN NGẮN HẠN", "100"],
        ["I. Tiền", None],
        ["1. Tiền mặt", "111"],
        ["Người lập biểu", "1"],
    ]
    inputs.add_batch(
        1, "dim_report_item_b01", make_sheet_rows(12, ["Tài sản", "Mã số"], *lines)
    )
    work.load(["dim_report_item_b01"])
    inputs.add_batch(
        2, "dim_report_item_b02", make_sheet_rows(8, ["1. Doanh thu", "01"])
    )
    assert_same_rows(
        work.load(["dim_report_item_b02"])
        .read("dim_report_item")
        .select("item_id", "parent_id"),
        [
            ("B01-DN_100", None),
            ("B01-DN_NODE_I_2", "B01-DN_100"),
            ("B01-DN_111", "B01-DN_NODE_I_2"),
            ("B02-DN_01", None),
        ],
    )


def test_plan_year_is_configurable(spark, work, inputs):
    sheets = {
        "KQKD_pa1": make_sheet_rows(
            5, ["Mã số", "NĂM 2031", "t2"], ["1.0", "120", None]
        ),
        "CĐKT_pa1": make_sheet_rows(
            1, ["Mã", "NĂM 2026", "NĂM 2031", "T3"], ["110", "1", "100", None]
        ),
        "Target_Vong_Quay": make_sheet_rows(1, ["Mã", "NĂM 2026"], ["VQ_KHO", "12"]),
    }
    inputs.add_batch(1, "fact_business_plan", **sheets)
    plan_df = star_schema.fact_business_plan_load(
        spark, inputs.path, config=replace(work.config, plan_year=2031)
    )
    expected = [
        ("B02-DN_1", date(2031, 2, 1), "0.00"),
        ("B01-DN_110", date(2031, 3, 1), "8.33"),
    ]
    assert_same_rows(
        plan_df.selectExpr("indicator_code", "month", "string(target_amount)"), expected
    )


def test_upsert_rejects_duplicate_keys_and_is_idempotent(
    spark, inputs, warehouse_dir, stopped
):
    def upsert():
        return customers.customer_upsert(
            spark, inputs.path, warehouse_dir=warehouse_dir
        )

    inputs.add_batch(
        2,
        CUSTOMERS,
        make_list_sheet(CUSTOMERS, ["A", "second", "street"], [None, "nameless"]),
    )
    inputs.add_batch(
        3,
        CUSTOMERS,
        make_list_sheet(CUSTOMERS, ["B", "twice"], ["B", "twice"], ["A", "refused"]),
    )
    upsert()
    inputs.add_batch(
        1, CUSTOMERS, make_list_sheet(CUSTOMERS, ["A", "late"], ["a", "other case"])
    )
    inputs.add_batch(4, CUSTOMERS, make_list_sheet(CUSTOMERS, ["A", "fourth"]))
    stopped(upsert)
    upsert()
    assert_same_rows(
        upsert(),
        [
            (1, "A", "fourth", None, None, 1, 4, 3),
            (1, "a", "other case", None, None, 1, 1, 1),
        ],
    )
    rejected_df = Warehouse(spark, warehouse_dir).read("customers_rejected_rows")
    expected = [
        (2, None, "the key is missing"),
        *[(3, "B", "partner_code is repeated")] * 2,
    ]
    assert_same_rows(
        rejected_df.select("batch_id", "partner_code", "problem"), expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_appended_keys_stay_consecutive_across_partitions_runs_and_interruptions(
    spark, inputs, source, warehouse_dir, stopped
):
    def append():
        return ledger.append_with_surrogate_ids(
            spark, inputs.path, warehouse_dir=warehouse_dir
        )

    midpoint = len(source.registry) // 2
    inputs.add("sheet_rows", source["sheet_rows"])
    inputs.add("stored_ledger", source["stored_ledger"])
    inputs.add("batch_registry", source.registry[:midpoint])
    append()
    inputs.add("batch_registry", source.registry[midpoint:])
    stopped(append)
    assert_same_rows(append(), jobs.append_with_surrogate_ids(source))
    ledger_df = Warehouse(spark, warehouse_dir).read("appended_ledger")
    assert_same_rows(
        ledger_df.filter("source_file IS NULL").select(*source["stored_ledger"][0]),
        source["stored_ledger"],
    )
    assert (
        ledger_df.filter("source_file IS NOT NULL")
        .select("loaded_at")
        .distinct()
        .count()
        == 2
    )


def test_period_merge_deletes_in_range_rows_from_years_without_incoming_data(
    spark, inputs, warehouse_dir
):
    dates_by_key = {10: date(2019, 12, 31), 20: date(2023, 6, 1), 30: None}
    base_row = {"company_id": 1, "batch_id": 99, "loaded_at": make_timestamp(-9)}
    inputs.add(
        "stored_ledger",
        (
            {**base_row, "row_key": key, "posting_date": posting_date}
            for key, posting_date in dates_by_key.items()
        ),
    )
    inputs.add_batch(
        1, CASH, make_ledger_sheet(["1/1/2020", "mistyped year"], ["1/1/2026", "new"])
    )
    for _ in range(2):
        merged_df = ledger.ledger_period_merge(
            spark, inputs.path, warehouse_dir=warehouse_dir
        )
        assert_same_rows(merged_df, jobs.ledger_period_merge(Source(inputs.path)))
    warehouse = Warehouse(spark, warehouse_dir)
    keys_df = warehouse.read("merged_ledger").selectExpr(
        "row_key", "year(loaded_at) = 2025"
    )
    assert_same_rows(keys_df, [(10, True), (30, True), (31, False), (32, False)])
    assert_same_rows(
        warehouse.read("ledger_merge_counts").select("rows_deleted", "rows_inserted"),
        [(1, 2), (0, 0)],
    )


def test_constraint_violations_are_logged_with_rejected_rows(
    spark, source, warehouse_dir
):
    outcomes_df = ledger.atomic_checked_load(
        spark, source.folder, warehouse_dir=warehouse_dir
    )
    warehouse = Warehouse(spark, warehouse_dir)
    failed_batches = collect_tuples(
        outcomes_df.filter("bad_rows > 0").select("batch_id", "bad_rows")
    )
    assert failed_batches
    assert_same_rows(
        warehouse.read("checked_accounts_payable_rejected_rows")
        .groupBy("batch_id")
        .count(),
        failed_batches,
    )
    logged_errors_df = warehouse.read("load_results").filter(
        "error_msg RLIKE 'posting_date is null|is longer than'"
    )
    assert_same_rows(logged_errors_df.select("batch_id", "bad_rows"), failed_batches)

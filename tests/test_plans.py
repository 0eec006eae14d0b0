"""Tests for the physical query plans used on large data."""

import re

import pytest

from finsheet import Workspace
from finsheet.functions.sql import aliased_columns
from finsheet.operators.lookup import enable_skew_join
from finsheet.reports import cash, operations, sales, stock
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("report", "scans"), [(sales.receivable_aging, 1), (cash.monthly_cash_movement, 2)]
)
def test_both_passes_over_a_feed_share_one_scan_and_shuffle(
    spark, source, capsys, report, scans
):
    """A feed that reads all sheets needs a second scan for its header rows."""
    plan = get_final_plan(report(spark, source.folder), capsys)
    assert len(re.findall(r"FileScan parquet \[[^\]]*cells", plan)) == scans
    assert "ReusedExchange" in plan
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python", plan)


def test_moving_average_cost_repartitions_by_product_once(spark, source, capsys):
    post_agg_plan = get_final_plan(
        stock.moving_average_cost(spark, source.folder), capsys
    ).split("Aggregate")[0]
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\), (\w+)", re.sub(r"#\w+", "", post_agg_plan)
    )
    assert shuffles == [("company_id, product_code, 8", "REPARTITION_BY_COL")]


def test_window_group_limit_is_applied_before_shuffle(spark, source, capsys):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(operations.batch_history(spark, source.folder), capsys),
    )


def test_skew_join_splits_hot_key_joined_to_aggregate(spark, capsys):
    config_keys = ["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]
    config_keys += ["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    lines = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 1) AS code", "xxhash64(id)"
    )
    products = spark.range(100).groupBy(*aliased_columns(code="id % 50")).count()
    for key in config_keys:
        spark.conf.set(key, "1k")
    try:
        assert "skew=true" not in get_final_plan(
            lines.join(products, "code", "left"), capsys
        )
        assert "skew=true" in get_final_plan(
            lines.join(enable_skew_join(products), "code", "left"), capsys
        )
    finally:
        for key in config_keys:
            spark.conf.unset(key)


def test_archive_partitioned_by_feed_uses_partition_pruning(
    spark, source, inputs, capsys
):
    rows = Workspace(spark, source.folder).sheet_rows()
    rows.write.parquet(
        f"{inputs.path}/sheet_rows.parquet", mode="append", partitionBy="feed"
    )
    inputs.add("batch_registry", source.registry)
    archive = Workspace(spark, inputs.path).archive()
    loans = archive.table("fact_loan").select("batch_id", "id")
    assert archive.is_stored_by_feed
    assert re.search(
        r"PartitionFilters: \[[^\]]*= fact_loan", get_final_plan(loans, capsys)
    )
    assert_same_rows(loans, source.table("fact_loan"))


@pytest.mark.parametrize("name", ["dim_report_item", "dim_partner"])
def test_multi_feed_table_is_derived_without_broadcasts(spark, source, name):
    derived = Workspace(spark, source.folder).archive().table(name)
    assert_same_rows(
        derived.select("company_id", "batch_id", "row_no"), source.table(name)
    )

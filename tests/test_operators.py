"""Tests for the skew-handling operators, forced to use their large-data execution plans."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import collect_list, desc, spark_partition_id

from finsheet.operators import lookup, similarity
from finsheet.operators.components import connected_components
from finsheet.operators.ordered import (
    SLICE_COLUMN,
    before_each_row,
    assign_range_slices,
)
from finsheet.operators.periods import resolve_period_owners
from finsheet.reports.partners import assign_identity_groups
from finsheet.session import materialize
from tests.brute_force import reports
from tests.builders import make_timestamp
from tests.compare import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_SHARE", 0.1)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_slices(spark, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice("aabbbbbbc"), n, n if rng.random() < 0.01 else None)
        for n in range(3000)
    ] + [("d", 0, 5)]
    expected, values_by_key = [], {}
    for key, n, value in sorted(rows, key=lambda row: row[1], reverse=descending):
        preceding = values_by_key.setdefault(key, [])
        values = [x for x in preceding if x is not None]
        expected.append(
            (
                key,
                n,
                value,
                len(preceding),
                max(values, default=None),
                min(values, default=None),
            )
        )
        preceding.append(value)
    df = spark.createDataFrame(rows, "key string, n int, value int")
    aggregates = {
        "place": ("sum", "1"),
        "most": ("max", "value"),
        "least": ("min", "value"),
    }
    assert_same_rows(
        before_each_row(df, ["key"], [desc("n") if descending else "n"], **aggregates),
        expected,
    )


def test_hot_key_is_split_into_range_slices(spark):
    slices = materialize(
        assign_range_slices(
            spark.range(8000).selectExpr("'hot' AS key", "id"), ["key", "id"]
        )
    )
    assert (
        max(size for _, size in slices.groupBy(SLICE_COLUMN).count().collect()) < 2000
    )


def test_multi_century_range_is_expanded_only_for_years_with_rows(spark):
    days = {
        1: [date(2026, 3, 1), date(2026, 3, 3)],
        2: [date(26, 12, 31), date(9026, 1, 1)],
        3: [date(2026, 3, 3)],
    }
    loads = spark.createDataFrame(
        [
            (1, "cash", batch, make_timestamp(batch), True, periods, int(batch == 1))
            for batch, periods in days.items()
        ],
        """company_id long, feed string, batch_id long, created_at timestamp_ntz, is_new boolean,
        periods array<date>, undated_rows long""",
    )
    expected = {
        date(2026, 1, 1) + timedelta(days=n): 2 for n in range(365)
    } | dict.fromkeys(days[2], 2)
    expected |= {date(2026, 3, 3): 3, None: 1}
    assert_same_rows(
        resolve_period_owners(loads, by_range=True).select("period", "batch_id"),
        expected.items(),
    )


def test_large_lookup_is_salted_instead_of_broadcast(spark, no_broadcast):
    lookup_df = materialize(spark.range(50).selectExpr("id AS key", "id * 10 AS value"))
    skewed_df = spark.range(4000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS code"
    )
    joined = lookup.Lookup(lookup_df, "key").attach(
        skewed_df, "code", ["id"], found="value"
    )
    expected = [
        (n, code * 10 if code is not None and code < 50 else None)
        for n, code in collect_tuples(skewed_df)
    ]
    assert_same_rows(joined.select("id", "found"), expected)
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 1000
    )


@pytest.mark.parametrize(
    "nested", ["array(named_struct('texts', array({}, NULL)), NULL)", "map('text', {})"]
)
def test_lookup_size_estimate_includes_nested_values(
    spark, no_broadcast, monkeypatch, nested
):
    monkeypatch.setattr("finsheet.operators.lookup.BROADCAST_BYTES", 10_000)
    for length, is_broadcast in ((10, True), (5_000, False)):
        lookup_df = spark.range(3).selectExpr(
            "id", nested.format(f"repeat('x', {length})") + " AS held"
        )
        joined = lookup.Lookup(lookup_df, "id").attach(
            spark.range(9), "id", ["id"], held="held"
        )
        assert (
            "BroadcastHashJoin"
            in joined._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast


def test_connected_components_contracts_graph_until_it_fits_in_one_task(
    spark, as_on_a_cluster
):
    chains = [(n, n + 3) for n in range(900)]
    star = [(-1, -n) for n in range(2, 400)]
    edges = spark.createDataFrame(
        [*chains, *star, (5000, 5000), (5001, None)], "a long, b long"
    )
    actual = (
        connected_components(edges, edges_per_task=400)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    expected = [
        list(range(-399, 0)),
        *(list(range(start, 903, 3)) for start in range(3)),
    ]
    assert sorted(sorted(nodes) for _, nodes in actual) == expected


def test_identity_groups_handle_long_chains_and_skewed_names(spark, no_broadcast):
    chain = [(f"tax {n // 2}", f"Firm {(n + 1) // 2}") for n in range(150)]
    skewed = [(f"other {n}", "Khách  LẺ" if n % 2 else " khách lẻ") for n in range(150)]
    edge_cases = [
        (None, None),
        (None, None),
        ("tax 3 ", None),
        (None, "firm 9"),
        ("same", "other"),
        ("other", "same"),
    ]
    partners = [
        {
            "batch_id": n % 7,
            "row_no": n,
            "company_id": n % 5,
            "partner_code": None,
            "tax": tax,
            "partner_name": name,
        }
        for n, (tax, name) in enumerate(chain + skewed + edge_cases)
    ]
    schema = "batch_id long, row_no int, company_id long, partner_code string, tax string, partner_name string"
    assert_same_rows(
        assign_identity_groups(spark.createDataFrame(partners, schema)),
        reports.compute_identity_groups(partners),
    )


def test_finds_similar_names_in_oversized_and_tiled_buckets(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", 3)
    monkeypatch.setattr(similarity, "NAMES_PER_TILE", 5)
    rng = random.Random(2)
    names = {
        "công ty tnhh một thành viên thương mại "
        + "".join(rng.choices("abcdeghi", k=9))
        for _ in range(200)
    }
    names |= {f"{min(names)} - cn {n}" for n in range(30)}
    names |= {"ab", "aaa", "aaaa", "abcdef", "abcdefg", "😀bcdef", "😀bcdef😀"}
    pairs = similarity.find_similar_pairs(
        spark.createDataFrame([(name,) for name in names], "name string")
    )
    pairs = collect_tuples(pairs)
    true_pairs = set(reports.find_similar_names(names))
    assert len(pairs) == len(set(pairs)) and set(pairs) <= true_pairs
    assert len(pairs) >= 0.99 * len(true_pairs) > 400
    assert {
        ("aaa", "aaaa", 1.0),
        ("abcdef", "abcdefg", 0.8),
        ("😀bcdef", "😀bcdef😀", 0.8),
    } <= set(pairs)

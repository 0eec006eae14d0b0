import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count

from finsheet.functions.sql import with_sql_columns
from finsheet.llm import embedding_dedup
from finsheet.llm.cluster_shards import assign_overlapping_shards
from finsheet.llm.dense_cores import assign_blocks_by_core
from finsheet.llm.embedding_dedup import RecallTooLowError, find_near_duplicate_vectors
from finsheet.llm.pruned_graph import DEGREE, PrunedGraph
from finsheet.llm.queries import embedding_near_duplicates
from finsheet.llm.tiles import assign_blocks, replicate_to_tiles
from finsheet.session import materialize, ship_library
from tests.llm.corpus import (
    find_connected_components,
    get_executed_plan,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(cluster_sizes, noise, seed=0, width=32):
    """Return shuffled vectors in clusters of the given sizes around random centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        l2_normalize(rng.normal(size=(len(cluster_sizes), width))),
        cluster_sizes,
        axis=0,
    )
    vectors = centroids + noise * l2_normalize(rng.normal(size=centroids.shape))
    return rng.permutation(vectors).astype(np.float32).astype(float)


def true_links(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_greedy_search_finds_near_neighbours_of_unseen_queries():
    vectors = l2_normalize(make_clustered_vectors([300] + [1] * 700, 0.05))
    graph = PrunedGraph.build(vectors, 24)
    assert graph.neighbours.shape[1] == 2 * DEGREE
    queries = l2_normalize(
        vectors
        + 0.1 * l2_normalize(np.random.default_rng(1).normal(size=vectors.shape))
    )
    in_range = queries @ vectors.T >= 0.98
    matches = graph.range_search(queries, 0.98, 24)
    assert ((matches & in_range).sum(axis=1) / in_range.sum(axis=1)).mean() > 0.95


def test_links_have_no_false_positives_and_high_recall_on_skewed_data(spark):
    vectors = np.r_[
        make_clustered_vectors([500], 0.08),
        make_clustered_vectors([60] + [5] * 40 + [2] * 150 + [1] * 440, 0.13, seed=1),
    ]
    vectors = np.r_[vectors, vectors[450:550]]
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    rows = [
        (n, vector.tolist(), int(label))
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    result = sorted(
        find_near_duplicate_vectors(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), shard_size=100
        ).collect()
    )
    links = true_links(vectors) & (labels[:, None] == labels)
    actual = np.array([row.n_links for row in result])
    expected = links.sum(axis=1)
    assert (actual <= expected).all()
    assert (actual[expected > 0] / expected[expected > 0]).mean() > 0.95
    assert result[0].audited_recall == pytest.approx(
        actual.sum() / expected.sum(), abs=0.02
    )
    components = find_connected_components(len(rows), zip(*np.nonzero(links)))
    assert all(
        row.component_id in component for row, component in zip(result, components)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    assert (
        np.mean(
            [
                row.component_id == min(component)
                for row, component in zip(result, components)
            ]
        )
        > 0.97
    )


def test_dense_core_is_linked_exactly_without_pairwise_tiling(spark):
    core_vectors = make_clustered_vectors([1500], 0.01)
    non_core_vectors = np.r_[
        make_clustered_vectors([40], 0.18), make_clustered_vectors([1] * 20, 0, seed=1)
    ]
    vectors = np.r_[core_vectors, non_core_vectors]
    rows = [(n, n, vector.tolist(), 1 + n % 2) for n, vector in enumerate(vectors)]
    points = spark.createDataFrame(
        rows, "point long, spread long, vector array<float>, copies long"
    )
    # Two large shards each contain every point, and a small shard contains a subset.
    shard_expr = (
        "explode(if(point % 20 = 0, array(5L, 7L, 3L), array(5L, 7L))) AS shard"
    )
    members = with_sql_columns(
        points.selectExpr("*", shard_expr),
        group="'all'",
        blocks="if(shard = 3, 1L, 16L)",
    )
    ship_library(spark)
    members, core_links = assign_blocks_by_core(members, 0.98, block_size=100)
    assert replicate_to_tiles(members).filter(
        f"point < {len(core_vectors)} AND shard != 3"
    ).count() == 2 * len(core_vectors)
    actual = (
        embedding_dedup._search(members, 0.98, 24)
        .unionByName(core_links)
        .groupBy("point")
        .sum("links")
    )
    expected = true_links(vectors) @ [copies for *_, copies in rows]
    assert dict(actual.collect()) == {
        point: links for point, links in enumerate(expected) if links
    }


def test_sharding_covers_every_point_with_bounded_block_size(spark):
    rows = [
        (n, "all", vector.tolist())
        for n, vector in enumerate(make_clustered_vectors([400] + [1] * 800, 0.05))
    ]
    points = spark.createDataFrame(
        rows, "spread long, group string, vector array<float>"
    )
    members = assign_overlapping_shards(points, 0.98, shard_size=60, overlap=2)
    assert members.select("spread").distinct().count() == len(rows)
    shards = members.groupBy("shard", "blocks").agg(count("*").alias("size")).collect()
    assert all(shard.size <= 120 * shard.blocks for shard in shards)
    assert [400 <= shard.size < 500 for shard in shards if shard.blocks > 1] == [True]


def test_broadcast_and_joined_centroids_produce_same_shards(spark, monkeypatch):
    rows = [
        (n, f"group {n % 2}", vector.tolist())
        for n, vector in enumerate(make_clustered_vectors([1] * 500, 0.05))
    ]
    points = spark.createDataFrame(
        rows, "spread long, group string, vector array<float>"
    )

    def collect_shard_assignments():
        return sorted(
            assign_overlapping_shards(points, 0.98, shard_size=100, overlap=2)
            .select("spread", "shard")
            .collect()
        )

    broadcast_assignments = collect_shard_assignments()
    monkeypatch.setattr("finsheet.llm.cluster_shards.BROADCAST_BYTES", 0)
    assert collect_shard_assignments() == broadcast_assignments
    assert len({row.shard for row in broadcast_assignments}) > 2


def test_index_build_and_search_reuse_vector_shuffle(spark):
    rows = [
        (n, n, vector.tolist())
        for n, vector in enumerate(make_clustered_vectors([40], 0.05))
    ]
    members = spark.createDataFrame(
        rows, "point long, spread long, vector array<float>"
    )
    members = with_sql_columns(
        members,
        group="'all'",
        copies="1L",
        shard="0L",
        blocks="3L",
        core="bigint(NULL)",
    )
    members = materialize(
        with_sql_columns(assign_blocks(members, "spread"), set_apart="false")
    )
    ship_library(spark)
    result = embedding_dedup._search(members, 0.98, 24)
    assert sum(row.links for row in result.collect()) == 40 * 39
    assert re.search(r"ReusedExchange \[.*vector", get_executed_plan(result))


def test_audit_retries_or_raises_on_low_recall(spark, monkeypatch):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(make_clustered_vectors([2] * 400, 0.12, width=6))
    ]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    monkeypatch.setattr("finsheet.llm.cluster_shards.SAMPLE_PER_CENTRE", 2)
    monkeypatch.setattr(embedding_dedup, "EFFORTS", ((1, 4),))
    with pytest.raises(RecallTooLowError):
        find_near_duplicate_vectors(df, min_recall=0.97, shard_size=50)
    monkeypatch.setattr(embedding_dedup, "EFFORTS", ((1, 4), (3, 24)))
    assert (
        find_near_duplicate_vectors(df, min_recall=0.97, shard_size=50)
        .first()
        .audited_recall
        >= 0.97
    )


def test_audit_detects_missed_pairs_despite_dense_cluster(spark, monkeypatch):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(
            np.r_[
                make_clustered_vectors([100], 0.05),
                make_clustered_vectors([2] * 50, 0.05, 1),
            ]
        )
    ]
    original_search = embedding_dedup._search
    monkeypatch.setattr(embedding_dedup, "EFFORTS", ((2, 24),))
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda *args: original_search(*args).filter("links > 1"),
    )
    with pytest.raises(RecallTooLowError, match="only 50.0%"):
        find_near_duplicate_vectors(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))


def test_audit_expands_sample_to_detect_rare_links(spark, monkeypatch):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(make_clustered_vectors([2] + [1] * 600, 0.05))
    ]
    original_search = embedding_dedup._search
    monkeypatch.setattr(embedding_dedup, "EFFORTS", ((2, 24),))
    monkeypatch.setattr(
        embedding_dedup, "_search", lambda *args: original_search(*args).limit(0)
    )
    with pytest.raises(RecallTooLowError, match="only 0.0%"):
        find_near_duplicate_vectors(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), audited_points=16
        )


def test_recall_is_null_without_links_to_audit(spark):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(make_clustered_vectors([1] * 20, 0.05))
    ]
    result = find_near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), audited_points=4
    )
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert [(row.n_links, row.audited_recall) for row in result.collect()] == [
        (0, None)
    ] * 20


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (40, [1.0, 0.0], None),
        (41, [1.0, 0.0], None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    cases = [
        ((1, [1.0, 0.0], 1), (4, 1, True)),
        ((2, [1e30, 0.0], 1), (4, 1, False)),
        ((2, [1e30, 0.0], 1), (4, 1, False)),
        ((None, [1.0, 0.0], 1), (4, 1, False)),
        ((3, [1.0, 0.2], 1), (5, 1, False)),
        ((4, [1.0, 0.4], 1), (1, 1, False)),
        ((5, [1.0, -0.21], 1), (0, 5, True)),
        ((6, [1.0, 0.0], 2), (0, 6, True)),
        ((7, [1.0, 0.0, 0.0], 1), (0, 7, True)),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(rows + [row for row, _ in cases], EMBEDDINGS_SCHEMA)
    )
    actual = Counter(row[:4] for row in find_near_duplicate_vectors(df).collect())
    assert actual == Counter(expected + [(row[0], *result) for row, result in cases])


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    _, vectors, labels = map(
        np.array,
        zip(*sorted(spark.read.parquet(f"{input_dir}/embeddings.parquet").collect())),
    )
    result = embedding_near_duplicates(spark, input_dir)
    assert result.dtypes[1:4] == [
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    expected = (true_links(vectors) & (labels[:, None] == labels)).sum(axis=1)
    assert [row.n_links for row in sorted(result.collect())] == expected.tolist()

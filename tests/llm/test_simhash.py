import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from finsheet.llm import simhash
from finsheet.llm.queries import simhash_near_duplicates
from finsheet.llm.vantage_tree import VantageTree, find_pairs_within_radius
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows):
    """Return each row's expected result and its connected component as a set of row indices."""
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = find_connected_components(
        len(rows),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ),
    )
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], f"{fp:016x}", component_id)
        for row, fp, component_id in zip(rows, fingerprints, component_ids)
    ], components


def all_close_pairs(points, radius):
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


def make_clustered_points():
    """Generate random points, near-duplicates of some of them, and one cluster too dense to split."""
    rng = np.random.default_rng(0)

    def flip_random_bits(points, bit_width):
        masks = np.uint64(1) << rng.integers(
            bit_width, size=(3, len(points)), dtype=np.uint64
        )
        return points ^ np.bitwise_xor.reduce(masks * (rng.random(masks.shape) < 0.7))

    random_points = rng.integers(2**64, size=2500, dtype=np.uint64)
    dense_cluster = flip_random_bits(np.full(1500, random_points[0]), 24)
    return np.unique(
        np.r_[random_points, flip_random_bits(random_points[:800], 64), dense_cluster]
    )


@pytest.fixture(scope="module")
def rows():
    words = prose("original", 700).split()
    near_duplicates = [
        " ".join(words[:-step] + prose(step, 2).split()) for step in range(1, 120, 2)
    ]
    duplicates = [prose("copied", 30)] * 40
    return [
        *make_edge_case_rows(),
        *enumerate(near_duplicates + duplicates, 1000),
        (None, duplicates[0]),
        (None, prose("no id", 40)),
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tree_radius_search_matches_brute_force(radius):
    points = make_clustered_points()
    assert {
        pair
        for pairs in find_pairs_within_radius(points, radius)
        for pair in zip(*pairs)
    } == all_close_pairs(points, radius)


def test_tree_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    leaves = np.concatenate(
        [leaves for _, leaves in VantageTree(points[::8], 2, 32).route(points)]
    )
    assert (np.bincount(leaves) ** 2).sum() < 0.1 * len(points) ** 2


def test_finds_all_pairs_across_overlapping_and_tiled_shards(spark):
    points = make_clustered_points()
    signed = points.view(np.int64).tolist()
    df = spark.createDataFrame(
        [(point,) for point in [*signed, *signed[:50], None]], "simhash long"
    )
    actual = [
        (row.a, row.b)
        for row in simhash.find_fingerprint_pairs(df, shard_size=200).collect()
    ]
    assert sorted(actual) == sorted(
        tuple(sorted((signed[a], signed[b]))) for a, b in all_close_pairs(points, 2)
    )


def test_near_duplicate_groups_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(simhash, "MIN_SHARD", 16)
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 3)
    expected, components = brute_force(rows)
    assert max(len({expected[n][1] for n in component}) for component in components) > 5
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert Counter(
        map(tuple, simhash.find_near_duplicate_groups(docs).collect())
    ) == Counter(expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    retained_indices = [
        rows.index((row.doc_id, row.text)) for row in deduplicated.collect()
    ]
    assert sorted(min(components[n]) for n in retained_indices) == sorted(
        set(map(min, components))
    )
    assert all(expected[n][0] == expected[n][2] for n in retained_indices)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        simhash.find_near_duplicate_groups(no_docs).collect()
        == simhash.drop_near_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    result = simhash_near_duplicates(spark, input_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    expected, _ = brute_force(
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected)

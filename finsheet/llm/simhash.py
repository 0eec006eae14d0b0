"""Near-duplicate detection by SimHash (Charikar, STOC 2002), with vantage-point trees for exact pair search.

Texts are read once and never shuffled for the search, and fingerprints are deduplicated beforehand. The top of the
tree, built on a bounded sample, partitions the distinct fingerprints into overlapping shards, and each task builds
the subtree for its shard. The sample affects only load balancing, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, expr, min_by, struct
from xxhash import xxh64_intdigest

from finsheet.functions.sql import aliased_columns
from finsheet.llm.batches import apply_arrow_udf, sanitize_text
from finsheet.llm.tiles import TILE_COLUMNS, assign_blocks, replicate_to_tiles
from finsheet.llm.vantage_tree import (
    FINGERPRINT_BITS,
    VantageTree,
    find_pairs_within_radius,
)
from finsheet.operators.components import connected_components, min_reachable_nodes
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize, ship_library

SEED = 42
MAX_SAMPLE_SIZE = 1_000_000
SAMPLE_PER_SHARD = 64
MIN_SHARD, MAX_SHARD = 4096, 2_000_000
SHINGLES_PER_BATCH = 60_000
PAIRS_AT_ONCE = 500_000


def with_simhash(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add the 64-bit ``simhash`` of each full text: a bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are not deduplicated. A text with fewer than
    ``shingle_size`` words forms a single shingle. Null or blank text has no shingles, so its fingerprint is zero.
    """
    return docs.withColumn(
        "simhash", _simhash_column(docs, sanitize_text(), shingle_size)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Fingerprints within Hamming distance ``max_distance`` are linked, including the zero of null and blank texts.
    Duplicate rows are preserved. Rows with a null id are linked like any other, and a group whose ids are all null
    has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    grouped, _ = _compute_groups(docs, shingle_size, max_distance)
    return grouped.selectExpr(
        "doc_id", "lower(lpad(hex(simhash), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum id from each group found by ``find_near_duplicate_groups``.

    This also holds for duplicate rows and for null or non-unique ids. All columns are preserved.
    """
    grouped, groups = _compute_groups(docs, shingle_size, max_distance)
    id_stats = grouped.groupBy("doc_id").agg(
        *aliased_columns(rows="count(*)", stays="bool_and(doc_id <=> component_id)")
    )
    status_sql = "if(rows > 1 OR doc_id IS NULL, 'ambiguous', 'duplicate') AS verdict"
    flagged_ids = materialize(
        id_stats.filter("rows > 1 OR doc_id IS NULL OR NOT stays").selectExpr(
            "doc_id", status_sql
        )
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = Lookup(flagged_ids, "doc_id").attach(
        rows, "doc_id", ["row.text"], verdict="verdict"
    )
    deduplicated = rows.filter("doc_id IS NOT NULL AND verdict IS NULL").select("row.*")
    if flagged_ids.filter("verdict = 'ambiguous'").isEmpty():
        return deduplicated
    # A null or non-unique id cannot identify a row's group, so recompute the fingerprints of these rows.
    ambiguous = rows.filter("doc_id IS NULL OR verdict = 'ambiguous'")
    ambiguous = ambiguous.withColumn(
        "simhash", _simhash_column(docs, sanitize_text("row.text"), shingle_size)
    )
    min_id_rows = _with_group(ambiguous, groups).filter("doc_id <=> component_id")
    return deduplicated.union(
        min_id_rows.groupBy("component")
        .agg(min_by("row", "simhash").alias("row"))
        .select("row.*")
    )


def find_fingerprint_pairs(
    rows: DataFrame, max_distance: int = 2, shard_size: int | None = None
) -> DataFrame:
    """Return the distinct pairs (a < b) of ``simhash`` values within ``max_distance`` bits, with their ``distance``."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["simhash"].to_numpy())
        a, b = map(
            np.concatenate,
            zip(*find_pairs_within_radius(fingerprints.view(np.uint64), max_distance)),
        )
        return pa.table({"a": fingerprints[a], "b": fingerprints[b]})

    shards = _shard_fingerprints(
        materialize(rows.select("simhash").dropna().distinct()),
        max_distance,
        shard_size,
    )
    return (
        shards.applyInArrow(find_shard_pairs, "a long, b long")
        .distinct()
        .withColumn("distance", expr("bit_count(a ^ b)"))
    )


def _simhash_column(rows: DataFrame, text: Column, shingle_size: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_size)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_arrow_udf(rows, hash_batch, "long", text)


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, Lookup]:
    """Return each row's id, fingerprint and group, plus a fingerprint-to-group lookup that excludes singletons."""
    hashed = materialize(with_simhash(docs, shingle_size).select("doc_id", "simhash"))
    distinct_fingerprints = materialize(
        hashed.groupBy("simhash").agg(
            *aliased_columns(least_id="min(doc_id)", copies="count(*)")
        )
    )
    components = connected_components(
        _find_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "simhash")
    members = distinct_fingerprints.join(components, "simhash", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = materialize(
        members.selectExpr(
            "simhash", "least_id", "coalesce(component, simhash) AS component"
        )
    )
    min_ids = Lookup(
        materialize(
            members.groupBy("component").agg(*aliased_columns(least_id="min(least_id)"))
        ),
        "component",
    )
    groups = min_ids.attach(
        members, "component", ["simhash"], component_id="least_id"
    ).drop("least_id")
    groups = Lookup(materialize(groups), "simhash")
    return _with_group(hashed, groups), groups


def _with_group(rows: DataFrame, groups: Lookup) -> DataFrame:
    joined = groups.attach(
        rows, "simhash", ["doc_id"], component="component", component_id="component_id"
    )
    singleton_defaults = {"component": "simhash", "component_id": "doc_id"}
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def _find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges (a, b) with the same components as the exact pairs, at most one per fingerprint and shard."""

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        fingerprints = shard["simhash"].to_numpy()
        roots, pending, num_pending = np.arange(len(fingerprints)), [], 0

        def merge_pending_pairs() -> np.ndarray:
            return (
                min_reachable_nodes(
                    len(fingerprints), *roots[np.concatenate(pending, axis=1)]
                )[roots]
                if pending
                else roots
            )

        for pairs in find_pairs_within_radius(
            fingerprints.view(np.uint64), max_distance
        ):
            pending.append(pairs)
            if (num_pending := num_pending + len(pairs[0])) > PAIRS_AT_ONCE:
                roots, pending, num_pending = merge_pending_pairs(), [], 0
        root_fingerprints = fingerprints[merge_pending_pairs()]
        return pa.table({"a": fingerprints, "b": root_fingerprints}).filter(
            fingerprints != root_fingerprints
        )

    return _shard_fingerprints(distinct_fingerprints, max_distance, None).applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _shard_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int | None
) -> GroupedData:
    """Group materialized fingerprints so that every close pair shares a group. Oversized leaves are tiled."""
    spark = distinct_fingerprints.sparkSession
    total = distinct_fingerprints.count()
    if shard_size is None:
        shard_size = min(
            max(
                total // int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_SHARD
            ),
            MAX_SHARD,
        )
    sample_fraction = min(
        SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE_SIZE / max(total, 1), 1.0
    )
    sample = (
        distinct_fingerprints.select("simhash")
        .sample(sample_fraction, SEED)
        .toArrow()["simhash"]
        .to_numpy()
    )
    tree = VantageTree(sample.view(np.uint64), max_distance, SAMPLE_PER_SHARD)
    block_counts = np.maximum(
        1, np.rint(tree.sample_sizes / sample_fraction / shard_size)
    ).astype(np.int64)
    broadcast_routing = spark.sparkContext.broadcast((tree, block_counts))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, block_counts = broadcast_routing.value
        for batch in batches:
            for fingerprints, leaves in tree.route(
                batch["simhash"].to_numpy().view(np.uint64)
            ):
                yield pa.record_batch(
                    {
                        "simhash": fingerprints.view(np.int64),
                        "shard": leaves,
                        "blocks": block_counts[leaves],
                    }
                )

    ship_library(spark)
    routed = distinct_fingerprints.select("simhash").mapInArrow(
        route_to_shards, "simhash long, shard long, blocks long"
    )
    return replicate_to_tiles(assign_blocks(routed, "simhash")).groupBy(
        "shard", *TILE_COLUMNS
    )

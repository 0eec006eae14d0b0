"""Partition arbitrarily large groups of vectors into overlapping clusters that each fit in one task.

An oversized shard is split by fitting k-means on a bounded sample and assigning its vectors to their nearest
centroids. Child shards that are still too large are split again. The centroids are materialized and their size picks
the join strategy: a small table is broadcast to avoid shuffling the vectors, and a large one is joined, so that any
number of groups can be split at once.

Near duplicates in the sample are treated as one vector, so that a split never divides a dense group and loses its
links. Such a group ends up in one large shard, which the caller compares in tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from finsheet.functions.sql import aliased_columns, with_sql_columns
from finsheet.llm.batches import to_list_array, to_matrix
from finsheet.operators.components import min_reachable_nodes
from finsheet.operators.lookup import BROADCAST_BYTES, Lookup
from finsheet.session import materialize, ship_library, union_all

MAX_CENTROIDS = 512
SAMPLE_PER_CENTRE = 32
SAMPLES_PER_CENTROID = 64
KMEANS_ITERATIONS = 8
ROWS_PER_BATCH = 256
# A shard that retains more than this fraction of its parent shard is not split again.
MAX_CHILD_SHARD_RATIO = 0.9


def to_unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``vector`` column L2-normalized in double precision. Vectors must be finite and non-zero."""
    vectors = to_matrix(table["vector"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_overlapping_shards(
    points: DataFrame, least_cosine: float, shard_size: int, overlap: int
) -> DataFrame:
    """Return one row per point (``group``, ``vector``, hash column ``spread``) and assigned ``shard``.

    Each split assigns a point to at most ``overlap`` shards. A shard has about ``shard_size`` points, and at most
    ``2 * shard_size`` for each of its ``blocks``.
    """
    members = with_sql_columns(
        points, shard="xxhash64(group)", cut_from="CAST(NULL AS bigint)"
    )
    final_shards = []
    while True:
        shard_sizes = members.groupBy("shard").agg(
            *aliased_columns(size="count(*)", cut_from="max(cut_from)")
        )
        should_split = f"size > {2 * shard_size} AND coalesce(size <= {MAX_CHILD_SHARD_RATIO} * cut_from, true)"
        num_centroids = f"least(ceil({overlap} * size / {shard_size}), {MAX_CENTROIDS})"
        shard_sizes = materialize(
            shard_sizes.selectExpr(
                "shard", "size", f"if({should_split}, {num_centroids}, 0) AS centres"
            )
        )
        with_sizes = Lookup(shard_sizes, "shard").attach(
            members, "shard", ["spread"], size="size", centres="centres"
        )
        unsplit = with_sizes.filter("centres = 0")
        final_shards.append(
            unsplit.select(
                *points.columns,
                "shard",
                *aliased_columns(blocks=f"ceil(size / {2 * shard_size})"),
            )
        )
        if shard_sizes.filter("centres > 0").isEmpty():
            return union_all(final_shards)
        members = materialize(
            _split_shards(
                with_sizes.filter("centres > 0").drop("cut_from"), least_cosine, overlap
            )
        )


def _split_shards(members: DataFrame, least_cosine: float, overlap: int) -> DataFrame:
    def fit_shard_centroids(sample: pa.Table) -> pa.Table:
        centroids = _fit_centroids(
            to_unit_vectors(sample.sort_by("spread")),
            sample["centres"][0].as_py(),
            least_cosine,
        )
        return sample.select(["shard", "parts"])[:1].append_column(
            "matrix", to_list_array(centroids.reshape(1, -1))
        )

    def assign_child_shards(partition: pa.Table, centroid_table: pa.Table) -> pa.Table:
        row_indices = np.arange(len(partition))
        child_ids = np.zeros(len(partition), np.int64)
        if len(partition) and len(centroid_table):
            vectors = to_unit_vectors(partition).astype(np.float32)
            centroids = to_matrix(centroid_table["matrix"]).reshape(
                -1, vectors.shape[1]
            )
            row_indices, child_ids = _find_nearest_centroids(
                vectors, centroids, least_cosine, overlap
            )
        return partition.take(row_indices).append_column("child", pa.array(child_ids))

    ship_library(members.sparkSession)
    members = with_sql_columns(
        members, parts=f"ceil(size / (centres * {SAMPLES_PER_CENTROID}))"
    )
    sample = members.filter(
        f"pmod(xxhash64(spread, shard), size) < centres * {SAMPLE_PER_CENTRE}"
    )
    centroids_df = materialize(
        sample.groupBy("shard").applyInArrow(
            fit_shard_centroids, "shard long, parts long, matrix array<float>"
        )
    )
    salted = with_sql_columns(members, part="pmod(spread, parts)").drop(
        "parts", "centres"
    )
    schema = StructType([*salted.schema, StructField("child", LongType())])
    if (
        centroids_df.selectExpr("coalesce(sum(4 * size(matrix) + 32), 0)").first()[0]
        <= BROADCAST_BYTES
    ):
        assigned = salted.mapInArrow(
            _make_broadcast_assigner(assign_child_shards, centroids_df), schema
        )
    else:
        centroids_df = centroids_df.select(
            "shard", expr("explode(sequence(0L, parts - 1)) AS part"), "matrix"
        )
        assigned = (
            salted.groupBy("shard", "part")
            .cogroup(centroids_df.groupBy("shard", "part"))
            .applyInArrow(assign_child_shards, schema)
        )
    return with_sql_columns(
        assigned, shard="xxhash64(shard, child)", cut_from="size"
    ).drop("size", "part", "child")


def _make_broadcast_assigner(
    assign_fn: Callable[[pa.Table, pa.Table], pa.Table], centroids_df: DataFrame
) -> Callable:
    """Broadcast a small centroid table and return a function that applies ``assign_fn`` to each shard in a batch."""
    centroids_bc = centroids_df.sparkSession.sparkContext.broadcast(
        centroids_df.toArrow().sort_by("shard").combine_chunks()
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = centroids_bc.value["shard"].to_numpy()
        for batch in batches:
            sorted_batch = pa.table(batch).sort_by("shard")
            for shard, start, count in zip(
                *np.unique(sorted_batch["shard"], return_index=True, return_counts=True)
            ):
                centroid_table = centroids_bc.value[
                    shard_ids.searchsorted(shard) : shard_ids.searchsorted(
                        shard, "right"
                    )
                ]
                yield from assign_fn(
                    sorted_batch.slice(start, count), centroid_table
                ).to_batches()

    return assign_batches


def _fit_centroids(
    sample: np.ndarray, num_centroids: int, least_cosine: float
) -> np.ndarray:
    """Run spherical k-means on the sample's near-duplicate groups, initialized from the largest groups."""
    sample, component_ids = sample.astype(np.float32), np.arange(len(sample))
    for start in range(0, len(sample), ROWS_PER_BATCH):
        src, dst = np.nonzero(
            sample[start : start + ROWS_PER_BATCH] @ sample[start:].T >= least_cosine
        )
        component_ids = min_reachable_nodes(
            len(sample), component_ids[src + start], component_ids[dst + start]
        )[component_ids]
    component_sums = _sum_by_key(component_ids, sample)
    centroids = component_sums[
        np.argsort(-np.unique(component_ids, return_counts=True)[1], kind="stable")[
            :num_centroids
        ]
    ]
    for _ in range(KMEANS_ITERATIONS):
        centroids = _sum_by_key(
            (component_sums @ _l2_normalize(centroids).T).argmax(axis=1), component_sums
        )
    return _l2_normalize(centroids)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, least_cosine: float, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired arrays of row indices and centroid indices.

    Each row gets its nearest centroid, plus the next nearest ones whose cluster boundary is close enough for a link
    to cross, up to ``overlap`` in total.
    """
    cosines = vectors @ centroids.T
    row_indices = np.arange(len(vectors))
    nearest = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1)
    pairs = [(row_indices, nearest)]
    candidates = nearest
    for _ in range(min(overlap, len(centroids)) - 1):
        cosines[row_indices, candidates] = -np.inf
        candidates = cosines.argmax(axis=1)
        centroid_distance = np.linalg.norm(
            centroids[nearest] - centroids[candidates], axis=1
        )
        is_near_boundary = max_cosine - cosines[
            row_indices, candidates
        ] <= centroid_distance * np.sqrt(2 - 2 * least_cosine)
        pairs.append((row_indices[is_near_boundary], candidates[is_near_boundary]))
    return tuple(map(np.concatenate, zip(*pairs)))


def _sum_by_key(keys: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    return np.add.reduceat(vectors[order], np.unique(keys[order], return_index=True)[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)

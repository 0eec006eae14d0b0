"""Skip pairwise comparisons within large groups of near-identical vectors.

Sharding never splits such a group, so it ends up in one large shard. Its *core* is the set of vectors within half the
threshold angle of its centroid. By the triangle inequality every pair of them is linked, so their links can be counted
without a search. They are compared only with the rest of the shard, so the cost of a dense group is linear in its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finsheet.functions.sql import let, aliased_columns, with_sql_columns
from finsheet.llm.batches import to_list_array
from finsheet.llm.cluster_shards import to_unit_vectors
from finsheet.llm.tiles import assign_blocks
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize

CENTROID_CANDIDATES = 256
ROUNDING_MARGIN = 1e-9


def assign_blocks_by_core(
    members: DataFrame, least_cosine: float, block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign the output of ``assign_overlapping_shards`` to blocks for tiling, and count intra-core links.

    A point belongs to at most one ``core``. Each shard's largest core is flagged ``set_apart`` and placed in the
    shard's last blocks, which are tiled only against its non-``set_apart`` blocks.

    Returns the members with their blocks, and the link counts (None if no shard has multiple blocks). The counts have
    one row per core ``point``: ``links`` is the number of input rows represented by the core's other points, and
    ``root`` is the core's minimum point id.
    """
    members = assign_blocks(members, "spread")
    small_shards = with_sql_columns(
        members.filter("blocks = 1"), core="bigint(NULL)", set_apart="false"
    )
    if (large_shards := members.filter("blocks > 1")).isEmpty():
        return small_shards, None
    large_shards = materialize(
        _assign_cores(large_shards, least_cosine).drop("block", "blocks")
    )
    return small_shards.unionByName(
        _with_block_ids(large_shards, block_size)
    ), _count_intra_core_links(large_shards.filter("core = shard"))


def _assign_cores(large_shards: DataFrame, least_cosine: float) -> DataFrame:
    """Add the ``core`` column. A core uses its shard's id, and its centroid is estimated from the first block."""

    def estimate_centroid(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("spread"))
        is_linked = vectors[:CENTROID_CANDIDATES] @ vectors.T >= least_cosine
        vector_sum = vectors[is_linked[is_linked.sum(axis=1).argmax()]].sum(
            axis=0, keepdims=True
        )
        return pa.table(
            {
                "shard": sample["shard"][:1],
                "centre": to_list_array(vector_sum / (np.linalg.norm(vector_sum) or 1)),
            }
        )

    centroids = (
        large_shards.filter("block = 0")
        .groupBy("shard")
        .applyInArrow(estimate_centroid, "shard long, centre array<double>")
    )
    with_centroid = Lookup(materialize(centroids), "shard").attach(
        large_shards, "shard", ["spread"], centre="centre"
    )
    scaled = let(
        "top",
        "array_max(transform(vector, x -> abs(double(x))))",
        "transform(vector, x -> x / top)",
    )
    cosine = let(
        "scaled",
        scaled,
        f"{_dot_product('scaled', 'centre')} / sqrt({_dot_product('scaled', 'scaled')})",
    )
    is_in_core = f"{cosine} >= sqrt((1 + {least_cosine}D) / 2) + {ROUNDING_MARGIN}"
    with_core = with_sql_columns(
        with_centroid, core=f"if({is_in_core}, shard, NULL)"
    ).drop("centre")
    return with_sql_columns(with_core, core="min(core) OVER (PARTITION BY point)")


def _dot_product(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (total, product) -> total + product)"


def _with_block_ids(large_shards: DataFrame, block_size: int) -> DataFrame:
    shard_aggs = aliased_columns(
        size="sum(count)", largest="max(if(core IS NULL, NULL, struct(count, core)))"
    )
    shard_sizes = materialize(
        large_shards.groupBy("shard", "core").count().groupBy("shard").agg(*shard_aggs)
    )
    layout_columns = {
        "largest_core": "largest.core",
        "core_blocks": f"ceil(coalesce(largest.count, 0) / {block_size})",
        "other_blocks": f"greatest(ceil((size - coalesce(largest.count, 0)) / {block_size}), 1)",
    }
    with_layout = Lookup(shard_sizes, "shard").attach(
        large_shards, "shard", ["spread"], **layout_columns
    )
    in_largest_core = "coalesce(core = largest_core, false)"
    block_hash = "xxhash64(spread)"
    return with_sql_columns(
        with_layout,
        set_apart=in_largest_core,
        block=f"int(if({in_largest_core}, other_blocks + pmod({block_hash}, core_blocks), pmod({block_hash}, other_blocks)))",
        blocks=f"other_blocks + if({in_largest_core}, 0, core_blocks)",
    ).drop(*layout_columns)


def _count_intra_core_links(core_members: DataFrame) -> DataFrame:
    core_stats = materialize(
        core_members.groupBy("core").agg(
            *aliased_columns(size="sum(copies)", root="min(point)")
        )
    )
    with_stats = Lookup(core_stats, "core").attach(
        core_members, "core", ["point"], size="size", root="root"
    )
    return with_stats.selectExpr("point", "size - copies AS links", "root")

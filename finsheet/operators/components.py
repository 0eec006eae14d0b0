"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its minimum neighbour under a new pseudo-random ordering. This shrinks the graph
by a constant factor on average, so a chain of n nodes takes about log n iterations. The number of edges a task holds
in memory is bounded regardless of component size. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finsheet.functions.sql import aliased_columns
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize, ship_library

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Return a materialized mapping from each ``node`` in the edges (a, b) to its ``component``'s representative node.

    Self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(edges.filter("a != b").select("a", "b"))
    if edges.count() <= edges_per_task:
        star_edges = _contract_to_stars(edges.coalesce(1), edges_per_task, iteration)
        return materialize(star_edges.selectExpr("a AS node", "b AS component"))
    star_edges = materialize(
        _contract_to_stars(edges.distinct(), edges_per_task, iteration)
    )
    roots = star_edges.selectExpr(
        "a AS node", f"struct(xxhash64(b, {iteration}) AS place, b) AS root"
    )
    parents = materialize(
        roots.groupBy("node").agg(*aliased_columns(component="min(root).b"))
    )
    parent_lookup = Lookup(parents, "node")
    contracted = parent_lookup.attach(star_edges, "a", ["b"], new_a="component")
    contracted = parent_lookup.attach(
        contracted, "b", ["a"], new_b="component"
    ).selectExpr("new_a AS a", "new_b AS b")
    component_lookup = Lookup(
        connected_components(contracted, edges_per_task, iteration + 1), "node"
    )
    resolved = component_lookup.attach(
        parents, "component", ["node"], final="component"
    )
    return materialize(
        resolved.selectExpr("node", "coalesce(final, component) AS component")
    )


def min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute in memory the smallest node reachable via the edges (a, b) from each node in ``range(num_nodes)``."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def _contract_to_stars(
    edges: DataFrame, edges_per_task: int, iteration: int
) -> DataFrame:
    """Pre-aggregate each chunk of edges by linking every node (a) to the reachable node with the lowest hash (b)."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = pa.concat_batches(chunk).columns
        endpoints = pa.concat_arrays([a, b]).dictionary_encode()
        hashes = np.concatenate([hash_a, hash_b])
        codes = endpoints.indices.to_numpy()
        hash_order = np.argsort(hashes[np.unique(codes, return_index=True)[1]])
        ranks = np.argsort(hash_order)[codes]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch(
            [nodes, nodes.take(min_reachable_nodes(len(nodes), *np.split(ranks, 2)))],
            ["a", "b"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_task:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    ship_library(edges.sparkSession)
    hashed = edges.selectExpr(
        "a",
        "b",
        f"xxhash64(a, {iteration}) AS place_a",
        f"xxhash64(b, {iteration}) AS place_b",
    )
    return hashed.mapInArrow(contract_partition, edges.schema)

"""Near-duplicate detection for embeddings, using a flat graph index with robust pruning.

1. Identical vectors are deduplicated into one point, and each label's points are clustered into overlapping shards.
2. Each shard builds a pruned graph, and each point's adjacency lists are merged into one flat graph.
3. Every point is queried against the subgraphs of its shards, starting from their medoids. The search expands as
   long as it finds points in range. Candidates are verified in double precision.
4. A sample of points is compared with all rows, and grows until it contains enough linked points or all points. If
   recall on the sample is too low, the index is rebuilt with more overlap and a wider beam.

Tasks return link counts and spanning edges instead of all pairs, so the output for a dense group is linear in its size.
All pairs in the core of a large group are guaranteed to link, and are counted without a search (see ``dense_cores``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from finsheet.functions.sql import aliased_columns, with_sql_columns
from finsheet.llm.cluster_shards import assign_overlapping_shards, to_unit_vectors
from finsheet.llm.dense_cores import assign_blocks_by_core
from finsheet.llm.pruned_graph import PrunedGraph
from finsheet.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from finsheet.operators.components import connected_components, min_reachable_nodes
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize, ship_library, union_all

# (overlap, beam width) for each successive attempt to reach the target recall.
EFFORTS = ((2, 24), (3, 48), (6, 96))
# Linked points required by the recall audit; enough to keep the standard error under 0.02 at a recall near 0.9.
AUDITED_LINKED_POINTS = 256
AUDIT_BLOCK_BYTES = 16 * 2**20
QUERIES_PER_MATMUL = 1024

_PLACEMENT_COLUMNS = ["group", "shard", "block", "shard_blocks", "core"]


class RecallTooLowError(RuntimeError):
    """Raised when recall stays below the minimum for every setting in ``EFFORTS``."""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    least_cosine: float = 0.98,
    min_recall: float = 0.9,
    shard_size: int = 1024,
    audited_points: int = 1024,
) -> DataFrame:
    """Find near duplicates among rows of (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each input row. Rows are
    linked only if they have the same label and a cosine similarity of at least ``least_cosine``. ``component_id`` is
    the minimum id in the row's connected component, and the row with that id is kept.

    ``audited_recall`` is the fraction of the audited points' true links that were found. It is the same in all rows
    and is at least ``min_recall``. Mean per-point recall must meet the same threshold, so that the many links of one
    dense group cannot mask missed small groups. The audit starts with ``audited_points`` points and samples more when
    links are rare. ``audited_recall`` is null if all points were audited and no two distinct vectors are linked.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never link. Duplicate rows link to each other and are preserved in the output. A
    row with a null id links normally, but is kept only if all ids in its component are null. Other columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    rows = _with_group_and_digest(embeddings)
    points = rows.filter("digest IS NOT NULL").groupBy("digest", "group")
    points = points.agg(
        *aliased_columns(
            vector="first(vector)", copies="count(*)", least_id="min(vec_id)"
        )
    )
    points = materialize(
        with_sql_columns(
            points, point="monotonically_increasing_id()", spread="xxhash64(digest)"
        )
    )
    ground_truth = _sample_ground_truth_links(points, least_cosine, audited_points)

    for overlap, beam in EFFORTS:
        members = assign_overlapping_shards(
            points.drop("digest", "least_id"), least_cosine, shard_size, overlap
        )
        members, core_links = assign_blocks_by_core(
            members, least_cosine, 2 * shard_size
        )
        found = _search(members, least_cosine, beam)
        found = materialize(
            found if core_links is None else found.unionByName(core_links)
        )
        links = found.groupBy("point").agg(F.sum("links").alias("links"))
        recall, macro_recall = _compute_recall(ground_truth, links)
        if recall is None or (worst_recall := min(recall, macro_recall)) >= min_recall:
            result = _join_results_to_rows(
                rows, points.join(links, "point", "left"), found
            )
            return result.withColumn("audited_recall", lit(recall).cast("double"))
    raise RecallTooLowError(
        f"only {worst_recall:.1%} of the audited links were found; try a larger shard_size"
    )


def _with_group_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add a ``group`` blocking key and, for rows that can link, a 128-bit ``digest`` of the group and vector."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    can_link = f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    rows = embeddings.selectExpr(
        "vec_id",
        "embedding",
        "label",
        "size(embedding) || ':' || string(label) AS group",
    )
    digest = "hex(xxhash64(1, group, embedding)) || ':' || hex(xxhash64(2, embedding, group))"
    return rows.selectExpr(
        "vec_id",
        "group",
        "embedding AS vector",
        f"if({can_link}, {digest}, NULL) AS digest",
    )


def _build_flat_graph(tiles: GroupedData, beam: int) -> DataFrame:
    """Return each ``point`` with its shard placements (``homes``) and the union of its ``neighbours`` across shards."""

    def build_tile_graph(tile: pa.Table) -> pa.Table:
        if tile["low_block"][0] != tile["high_block"][0]:
            # Points flagged set_apart have no diagonal tile, so emit their placement from the first tile they are in.
            core_points = tile.filter(
                pc.field("set_apart") & (pc.field("low_block") == 0)
            ).select(["point", *_PLACEMENT_COLUMNS])
            return core_points.append_column(
                "neighbours", pa.array([[]] * len(core_points), pa.list_(pa.int64()))
            )
        block = tile.sort_by("spread")
        neighbours = PrunedGraph.build(to_unit_vectors(block), beam).neighbours
        is_node = neighbours < len(block)
        offsets = np.r_[0, is_node.sum(axis=1).cumsum()].astype(np.int32)
        adjacency_lists = pa.ListArray.from_arrays(
            offsets, block["point"].to_numpy()[neighbours[is_node]]
        )
        return block.select(["point", *_PLACEMENT_COLUMNS]).append_column(
            "neighbours", adjacency_lists
        )

    schema = "point long, group string, shard long, block int, shard_blocks long, core long, neighbours array<long>"
    point_aggs = aliased_columns(
        homes=f"collect_list(struct({', '.join(_PLACEMENT_COLUMNS)}))",
        neighbours="array_distinct(flatten(collect_list(neighbours)))",
    )
    return (
        tiles.applyInArrow(build_tile_graph, schema).groupBy("point").agg(*point_aggs)
    )


def _search(members: DataFrame, least_cosine: float, beam: int) -> DataFrame:
    """Return each linked ``point`` per tile, with its count of linked rows (``links``) and its component ``root``.

    The build and search stages reuse the same shuffle of the vectors. Only adjacency lists are shuffled between them.
    """

    def search_tile(tile: pa.Table, adjacency: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("spread", "ascending")])
        adjacency = adjacency.take(pc.index_in(tile["point"], adjacency["point"]))
        tile = tile.drop_columns("core")
        for name in ("shards", "neighbours", "core"):
            tile = tile.append_column(name, adjacency[name])
        num_nodes = int(
            (tile["block"].to_numpy() == tile["low_block"].to_numpy()).sum()
        )
        query_offset = 0 if tile["low_block"][0] == tile["high_block"][0] else num_nodes
        is_linked = _find_verified_links(
            tile[:num_nodes], tile[query_offset:], query_offset == 0, least_cosine, beam
        )
        point_ids = tile["point"].to_numpy()
        copies = tile["copies"].to_numpy()
        query_idx, node_idx = np.nonzero(is_linked)
        query_idx += query_offset
        link_counts = np.bincount(query_idx, copies[node_idx], len(tile)) + np.bincount(
            node_idx, copies[query_idx], len(tile)
        )
        roots = point_ids[min_reachable_nodes(len(tile), query_idx, node_idx)]
        return pa.table(
            {"point": point_ids, "links": link_counts.astype(np.int64), "root": roots}
        ).filter(link_counts > 0)

    tiles = replicate_to_tiles(
        with_sql_columns(members, shard_blocks="blocks")
    ).groupBy("group", "shard", *TILE_COLUMNS)
    graph = _build_flat_graph(tiles, beam).selectExpr("*", "inline(homes)")
    graph = with_sql_columns(
        graph, shards="homes.shard", core="array_min(homes.core)", blocks="shard_blocks"
    )
    adjacency = (
        replicate_to_tiles(graph)
        .drop("homes", "block", "shard_blocks")
        .groupBy("group", "shard", *TILE_COLUMNS)
    )
    return tiles.cogroup(adjacency).applyInArrow(
        search_tile, "point long, links long, root long"
    )


def _find_verified_links(
    nodes: pa.Table,
    queries: pa.Table,
    is_self_join: bool,
    least_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean matrix of verified links between queries (rows) and nodes (columns).

    Each pair is counted once: in its core if both points share one, otherwise in the lowest shard containing both.
    """
    if not len(nodes) or not len(queries):
        return np.zeros((len(queries), len(nodes)), bool)
    node_vectors = to_unit_vectors(nodes)
    query_vectors = to_unit_vectors(queries)
    graph = PrunedGraph(node_vectors, _build_local_adjacency(nodes))
    is_linked = graph.range_search(
        None if is_self_join else query_vectors, least_cosine, beam
    )
    if is_self_join:
        is_linked = np.triu(is_linked | is_linked.T, 1)
    query_idx = np.flatnonzero(is_linked.any(axis=1))
    node_idx = np.flatnonzero(is_linked.any(axis=0))
    is_similar = query_vectors[query_idx] @ node_vectors[node_idx].T >= least_cosine
    lower_shards = np.unique(pc.list_flatten(nodes["shards"]))
    lower_shards = lower_shards[lower_shards < nodes["shard"][0].as_py()]
    shares_lower_shard = (
        _shard_membership_mask(queries.take(query_idx), lower_shards)
        @ _shard_membership_mask(nodes.take(node_idx), lower_shards).T
        > 0
    )
    is_linked[np.ix_(query_idx, node_idx)] &= is_similar & ~shares_lower_shard
    return is_linked & ~_in_same_core(queries, nodes)


def _in_same_core(queries: pa.Table, nodes: pa.Table) -> np.ndarray:
    cores = nodes["core"].drop_null().unique()
    query_cores, node_cores = (
        pc.index_in(points["core"], cores).fill_null(-1).to_numpy()
        for points in (queries, nodes)
    )
    return (query_cores[:, None] == node_cores) & (node_cores >= 0)


def _find_list_matches(
    lists: pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """For each list element found in ``values``, return the index of its list and its index in ``values``."""
    lists = lists.combine_chunks()
    value_idx = pc.index_in(lists.flatten(), values).fill_null(-1).to_numpy()
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[
            value_idx >= 0
        ],
        value_idx[value_idx >= 0],
    )


def _shard_membership_mask(points: pa.Table, shards: np.ndarray) -> np.ndarray:
    is_member = np.zeros((len(points), len(shards)), np.float32)
    is_member[_find_list_matches(points["shards"], pa.array(shards))] = 1
    return is_member


def _build_local_adjacency(nodes: pa.Table) -> np.ndarray:
    """Return the flat graph's adjacency lists restricted to ``nodes``, padded as ``PrunedGraph`` expects."""
    sources, targets = _find_list_matches(nodes["neighbours"], nodes["point"])
    columns = np.arange(len(sources)) - np.searchsorted(sources, sources)
    neighbours = np.full((len(nodes), columns.max(initial=0) + 1), len(nodes))
    neighbours[sources, columns] = targets
    return np.sort(neighbours, axis=1)


def _sample_ground_truth_links(
    points: DataFrame, least_cosine: float, audited_points: int
) -> DataFrame:
    """Return exact link counts for the linked points in a sample.

    The sample grows in batches of bounded size until it has enough linked points or all points have been audited.
    """
    corpus = points.select("point", "group", "vector", "copies")
    unaudited = candidates = points.select(
        "point", "group", "vector", xxhash64("spread").alias("turn")
    )
    batch_results = []
    num_linked = 0
    batch_size = max(audited_points, 1)
    while True:
        sample = unaudited.orderBy("turn", "point").limit(batch_size).toArrow()
        batch_results.append(_count_exact_links(sample, corpus, least_cosine))
        num_linked += batch_results[-1].count()
        if num_linked >= AUDITED_LINKED_POINTS or len(sample) < batch_size:
            return union_all(batch_results)
        last_hash, last_point = (sample[name][-1].as_py() for name in ("turn", "point"))
        unaudited = candidates.filter(
            (col("turn") > last_hash)
            | ((col("turn") == last_hash) & (col("point") > last_point))
        )
        batch_size = max(
            batch_size,
            min(4 * batch_size, AUDIT_BLOCK_BYTES * batch_size // sample.nbytes),
        )


def _count_exact_links(
    sample: pa.Table, points: DataFrame, least_cosine: float
) -> DataFrame:
    """Count each sampled point's links to the rows of other points by brute force, omitting points with no links."""
    sample_by_group = {
        group.as_py(): sample.filter(pc.field("group") == group)
        for group in sample["group"].unique()
    }
    queries = {
        group: (table["point"].to_numpy(), to_unit_vectors(table))
        for group, table in sample_by_group.items()
    }
    queries_bc = points.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in queries_bc.value.keys() & batch["group"].unique().to_pylist():
                block = batch.filter(pc.equal(batch["group"], group))
                block_vectors = to_unit_vectors(block)
                for start in range(
                    0, len(queries_bc.value[group][0]), QUERIES_PER_MATMUL
                ):
                    query_ids, query_vectors = (
                        column[start : start + QUERIES_PER_MATMUL]
                        for column in queries_bc.value[group]
                    )
                    is_similar = query_vectors @ block_vectors.T >= least_cosine
                    is_similar &= query_ids[:, None] != block["point"].to_numpy()
                    yield pa.record_batch(
                        {
                            "point": query_ids,
                            "links": is_similar @ block["copies"].to_numpy(),
                        }
                    )

    partial_counts = points.mapInArrow(count_links, "point long, links long").filter(
        "links > 0"
    )
    ground_truth = materialize(
        partial_counts.groupBy("point").agg(F.sum("links").alias("true_links"))
    )
    queries_bc.unpersist()
    return ground_truth


def _compute_recall(
    ground_truth: DataFrame, links: DataFrame
) -> tuple[float | None, float | None]:
    """Return overall (micro) recall and mean per-point (macro) recall. Both are None if there are no true links."""
    audit = ground_truth.join(links, "point", "left").fillna({"links": 0})
    return audit.selectExpr(
        "sum(links) / sum(true_links)", "avg(links / true_links)"
    ).first()


def _join_results_to_rows(
    rows: DataFrame, points: DataFrame, found: DataFrame
) -> DataFrame:
    components = connected_components(
        found.selectExpr("point AS a", "root AS b")
    ).withColumnRenamed("node", "point")
    linked = points.filter("copies > 1 OR links > 0").join(components, "point", "left")
    linked = with_sql_columns(
        linked,
        links="coalesce(links, 0) + copies - 1",
        component="coalesce(component, point)",
    )
    linked = materialize(linked.select("digest", "least_id", "links", "component"))
    min_id_lookup = Lookup(
        materialize(
            linked.groupBy("component").agg(*aliased_columns(least_id="min(least_id)"))
        ),
        "component",
    )
    linked = Lookup(
        materialize(
            min_id_lookup.attach(
                linked, "component", ["digest"], component_id="least_id"
            )
        ),
        "digest",
    )
    rows = linked.attach(
        rows.select("vec_id", "digest"),
        "digest",
        ["vec_id"],
        links="links",
        least="component_id",
    )
    rows = rows.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
    )
    return with_sql_columns(rows, kept="vec_id <=> component_id")

"""Block tiling for exact pairwise comparison within a shard that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_COLUMNS = ["low_block", "high_block"]


def assign_blocks(df: DataFrame, hash_column: str) -> DataFrame:
    """Assign each row a ``block`` by hashing ``hash_column`` modulo its shard's block count, ``blocks``."""
    return df.withColumn("block", pmod(xxhash64(hash_column), "blocks").cast("int"))


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row from ``assign_blocks`` to every tile that includes its block.

    A tile, identified by ``TILE_COLUMNS``, covers one or two blocks. Rows from different blocks share exactly one tile.
    Rows from the same block should be compared only in that block's diagonal tile. A single-block shard has one tile.
    """
    replicated = df.withColumn(
        "other", explode(sequence(lit(0), col("blocks").cast("int") - 1))
    )
    tile_exprs = dict(
        zip(TILE_COLUMNS, [least("block", "other"), greatest("block", "other")])
    )
    return replicated.withColumns(tile_exprs).drop("other", "blocks")

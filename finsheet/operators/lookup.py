"""Join rows with potentially skewed join keys to a lookup table with unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 * 2**20
HOT_SHARE = 0.001
SALT_BUCKETS = 1024
BYTES_PER_VALUE = 16


class Lookup:
    """A materialized lookup table with one row per ``key``. Its size is estimated once, and it is broadcast if small.

    Otherwise the join salts each hot key across ``SALT_BUCKETS`` buckets. Only the lookup rows for hot keys,
    at most 1 / ``HOT_SHARE`` of them, are replicated for each salt value.
    """

    def __init__(self, table: DataFrame, key: str):
        self._table, self._key = table, key
        size_exprs = [
            _size_in_bytes_expr(f"`{column.name}`", column.dataType)
            for column in table.schema
        ]
        size_bytes = table.selectExpr(
            f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()[0]
        self._is_small = size_bytes <= BROADCAST_BYTES

    def attach(
        self, rows: DataFrame, join_key: str, salt_columns: Sequence[str], **values: str
    ) -> DataFrame:
        """Left join on ``join_key``, adding a column per ``name="expression over the table"`` (null if unmatched).

        ``salt_columns`` are hashed to compute the salt and should distinguish rows that share a key.
        """
        lookup_df = self._table.selectExpr(
            f"{self._key} AS {join_key}",
            *[f"{sql} AS {name}" for name, sql in values.items()],
        )
        if self._is_small:
            return rows.join(broadcast(lookup_df), join_key, "left")
        hot_keys = (
            rows.filter(col(join_key).isNotNull())
            .freqItems([join_key], HOT_SHARE)
            .first()[0]
        )
        is_hot = col(join_key).isNull() | col(join_key).isin(hot_keys)
        salted = rows.withColumn(
            "_salt",
            when(is_hot, pmod(F.hash(*salt_columns), lit(SALT_BUCKETS))).otherwise(0),
        )
        replicated = lookup_df.withColumn(
            "_salt",
            explode(sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0))),
        )
        return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def _size_in_bytes_expr(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes, including nested values."""
    match kind:
        case StringType() | BinaryType():
            size_exprs = [f"octet_length({value})"]
        case StructType():
            size_exprs = [
                _size_in_bytes_expr(f"{value}.`{field.name}`", field.dataType)
                for field in kind
            ]
        case ArrayType():
            size_exprs = [
                f"aggregate({value}, 0L, (total, element) -> total + {_size_in_bytes_expr('element', kind.elementType)})"
            ]
        case MapType():
            accessors = {"map_keys": kind.keyType, "map_values": kind.valueType}
            size_exprs = [
                _size_in_bytes_expr(f"{accessor}({value})", ArrayType(dtype))
                for accessor, dtype in accessors.items()
            ]
        case _:
            size_exprs = []
    return " + ".join(
        [f"{BYTES_PER_VALUE}L", *(f"coalesce({expr}, 0)" for expr in size_exprs)]
    )


def with_hash_join_hint(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast or shuffle hash join hint to a DataFrame of at most ``max_rows`` short keys.

    Both hints avoid sorting the other side. Broadcasting, used for small key sets, also avoids shuffling it.
    """
    is_small = max_rows * len(keys.columns) * BYTES_PER_VALUE <= BROADCAST_BYTES
    return keys.hint("broadcast" if is_small else "shuffle_hash")


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated join input so adaptive query execution can split the other side's skewed partitions.

    Spark does this only if both inputs come directly from a shuffle, which an aggregate on the join key does not.
    """
    return aggregated.hint("rebalance")

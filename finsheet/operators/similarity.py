"""Find pairs of names whose trigram sets have a Jaccard similarity of at least 0.8.

MinHash LSH assigns similar names to the same buckets. Company names share long legal-form prefixes, which skews
some buckets with dissimilar names. Those buckets are split further by each name's rarest trigrams, with no loss
of recall (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Buckets that are still large are salted
into tiles for separate tasks. No bucket is capped, and every candidate pair is verified exactly.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, pandas_udf, size
from pyspark.sql.types import ArrayType, LongType

from finsheet.functions.sql import aliased_columns
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize

THRESHOLD = Decimal("0.8")

# The false negative rate for a pair exactly at the threshold is (1 - 0.8 ** 10) ** 48, under 0.5 percent.
BANDS = 48
HASHES_PER_BAND = 10
CROWDED_BUCKET = 64
NAMES_PER_TILE = 512


def find_similar_pairs(names: DataFrame) -> DataFrame:
    """Return name_a, name_b and similarity for a DataFrame of distinct ``name`` values, with name_a < name_b."""
    trigram_sets = materialize(_build_trigram_sets(names))
    bucket_col = explode(_minhash_bands("grams")).alias("bucket")
    members = _filter_colliding_buckets(
        trigram_sets.select("id", size("grams").alias("size"), bucket_col)
    )
    is_skewed = col("names") > CROWDED_BUCKET
    if not members.where(is_skewed).isEmpty():
        rebucketed = _filter_colliding_buckets(
            _split_by_rare_trigrams(members.where(is_skewed), trigram_sets)
        )
        members = members.where(~is_skewed).unionByName(rebucketed)
    return _verify_candidate_pairs(_generate_candidate_pairs(members), trigram_sets)


def _build_trigram_sets(names: DataFrame) -> DataFrame:
    """Build each name's trigram set. Three 21-bit code points fit in a bigint, so the encoding is collision-free."""
    trigram = "shiftleft(codes[i], 42) + shiftleft(codes[i + 1], 21) + codes[i + 2]"
    return (
        names.where("length(name) >= 3")
        .selectExpr(
            "name",
            "transform(split(name, ''), c -> bigint(ascii(c))) AS codes",
            "length(name) AS length",
        )
        .selectExpr(
            "unhex(md5(name)) AS id",
            "name",
            f"array_distinct(transform(sequence(0, length - 3), i -> {trigram})) grams",
        )
    )


def _minhash_bands(grams: str) -> Column:
    rng = np.random.default_rng(0)
    factors, offsets, weights = (
        rng.integers(2**64, size=(3, BANDS * HASHES_PER_BAND), dtype=np.uint64) | 1
    )

    def compute_buckets(sets: pd.Series) -> pd.Series:
        hashes = np.concatenate(sets.to_list()).view(np.uint64)
        starts = np.r_[0, sets.map(len).cumsum()][:-1]
        minhashes = [
            np.minimum.reduceat(hashes * factor + offset, starts)
            for factor, offset in zip(factors, offsets)
        ]
        weighted = (np.column_stack(minhashes) * weights).reshape(
            len(sets), BANDS, HASHES_PER_BAND
        )
        return pd.Series(list(weighted.sum(axis=2).view(np.int64)))

    buckets_udf = pandas_udf(compute_buckets, ArrayType(LongType()))
    return buckets_udf(expr(f"transform({grams}, gram -> xxhash64(gram))"))


def _filter_colliding_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of the few buckets with more than one name, and add the bucket size as ``names``."""
    members = materialize(members)
    bucket_sizes = Lookup(
        materialize(members.groupBy("bucket").count().where("count > 1")), "bucket"
    )
    return materialize(
        bucket_sizes.attach(members, "bucket", ["id"], names="count").where(
            "names IS NOT NULL"
        )
    )


def _split_by_rare_trigrams(members: DataFrame, trigram_sets: DataFrame) -> DataFrame:
    """Split buckets by prefix filtering on each name's rarest trigrams.

    Under any global ordering, two similar sets share one of the first n - ceil(0.8 n) + 1 trigrams of each.
    """
    grams = trigram_sets.join(members, "id", "left_semi").selectExpr(
        "id", "explode(grams) AS gram"
    )
    frequencies = Lookup(
        materialize(grams.groupBy("gram").agg(*aliased_columns(uses="count(*)"))),
        "gram",
    )
    prefixes = (
        frequencies.attach(grams, "gram", ["id"], uses="uses")
        .groupBy("id")
        .agg(
            *aliased_columns(grams="sort_array(collect_list(struct(uses, gram))).gram")
        )
        .selectExpr(
            "id",
            f"slice(grams, 1, size(grams) - int(ceil({THRESHOLD} * size(grams))) + 1) AS rarest",
        )
    )
    return members.join(prefixes, "id").selectExpr(
        "id",
        "size",
        "explode(transform(rarest, gram -> xxhash64(bucket, gram))) AS bucket",
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    members = members.selectExpr("*", f"int(ceil(names / {NAMES_PER_TILE})) AS tiles")
    left = members.selectExpr(
        "bucket", "pmod(hash(id), tiles) AS tile", "id AS id_a", "size AS size_a"
    )
    right = members.selectExpr(
        "bucket",
        "explode(sequence(0, tiles - 1)) AS tile",
        "id AS id_b",
        "size AS size_b",
    )
    return (
        left.join(right, ["bucket", "tile"])
        .where(
            f"id_a < id_b AND least(size_a, size_b) >= {THRESHOLD} * greatest(size_a, size_b)"
        )
        .select("id_a", "id_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, trigram_sets: DataFrame
) -> DataFrame:
    for side in "ab":
        aliased_sets = trigram_sets.selectExpr(
            f"id AS id_{side}", f"name AS {side}", f"grams AS grams_{side}"
        )
        candidates = candidates.join(aliased_sets, f"id_{side}")
    return (
        candidates.selectExpr("*", "size(array_intersect(grams_a, grams_b)) AS shared")
        .selectExpr(
            "a", "b", "shared", "size(grams_a) + size(grams_b) - shared AS either"
        )
        .where(f"shared >= {THRESHOLD} * either")
        .selectExpr(
            "least(a, b) AS name_a",
            "greatest(a, b) AS name_b",
            "shared / either AS similarity",
        )
    )

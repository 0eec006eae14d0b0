"""Document fingerprints as bottom-k sketches (Broder 1997; Beyer et al., SIGMOD 2007), using only Spark SQL functions.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a text's word shingles: a uniform sample that
is consistent across texts. The k smallest hashes of two sketches form the sketch of their union, so document chunks
or whole documents can be merged without the original text. A sketch with fewer than k hashes covers every shingle,
so estimates from such sketches are exact. All functions treat a null sketch as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
MERGE_FAN_IN = 4096

_HEX_DIGITS = 16
_MAX_HASH = 2**63 - 1


def with_sketch(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` of each full text. Rows are independent, so duplicates are preserved and there is no shuffle."""
    return docs.withColumn("sketch", sketch(col("text"), k, shingle_words))


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring case and whitespace differences.

    Text shorter than ``shingle_words`` is treated as one shingle. Null or blank text produces an empty sketch.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *[get(word_hashes, start + i) for i in range(shingle_words)]
            ),
        )
        return when(size(word_hashes) > 0, hashes)

    words = array_remove(split(lower(text), r"\s+"), "")
    return _bottom_k(
        _empty_if_null(
            _let(transform(words, lambda word: xxhash64(word)), hash_shingles)
        ),
        k,
    )


def merge(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches into the sketch of the union of their shingles.

    Merging chunks that overlap by one word less than the shingle length gives the sketch of the full text.
    """
    return _bottom_k(concat(*map(_empty_if_null, sketches)), k)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per key. Null keys are grouped like any other value.

    Uses a three-level tree aggregation with a fan-in of ``MERGE_FAN_IN``, so no task holds an entire large group.
    """
    merged_sketch = _bottom_k(flatten(collect_set("sketch")), k).alias("sketch")
    partials = parts.select(
        struct(*keys).alias("key"), "sketch", xxhash64("sketch").alias("branch")
    )
    for num_buckets in (MERGE_FAN_IN**2, MERGE_FAN_IN, 1):
        partials = partials.groupBy(
            "key", pmod("branch", lit(num_buckets)).alias("branch")
        ).agg(merged_sketch)
    return partials.select("key.*", "sketch")


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts have a similarity of 1."""
    a, b = _empty_if_null(a), _empty_if_null(b)
    return _intersection_ratio(array_union(a, b), a, b, k, if_none=lit(1.0))


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``a`` that are also in ``b``.

    Returns 1 if ``a`` is empty, and null if ``b`` is so much longer that no hash of ``a`` falls in its sketch's range.
    """
    a, b = _empty_if_null(a), _empty_if_null(b)
    return _intersection_ratio(a, a, b, k, if_none=when(size(a) == 0, 1.0))


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about 1 / sqrt(k - 2)."""
    hashes = _empty_if_null(hashes)
    normalized_kth_hash = get(hashes, k - 1) / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes)).otherwise(
        try_divide(lit(k - 1.0), normalized_kth_hash)
    )


def to_text(hashes: Column) -> Column:
    """Serialize a sketch as a lowercase hex string with 16 digits per hash."""
    return lower(
        array_join(
            transform(
                _empty_if_null(hashes), lambda h: lpad(F.hex(h), _HEX_DIGITS, "0")
            ),
            "",
        )
    )


def from_text(fingerprint: Column) -> Column:
    """Parse a sketch from the hex string produced by ``to_text``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return _empty_if_null(
        transform(hex_hashes, lambda h: conv(h, 16, -10).cast("long"))
    )


def _intersection_ratio(
    hashes: Column, a: Column, b: Column, k: int, if_none: Column
) -> Column:
    """Divide the intersection size of ``a`` and ``b`` by the number of ``hashes`` in the range both sketches cover.

    A full sketch is complete only up to its k-th hash, so hashes above the smaller k-th hash are excluded.
    """
    threshold = least(get(a, k - 1), get(b, k - 1), lit(_MAX_HASH))
    sample_size = _let(
        threshold, lambda limit: size(F.filter(hashes, lambda h: h <= limit))
    )
    return coalesce(try_divide(size(array_intersect(a, b)), sample_size), if_none)


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _empty_if_null(hashes: Column) -> Column:
    return coalesce(hashes, array_repeat(lit(0).cast("long"), 0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element of a lambda inside ``body``."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]

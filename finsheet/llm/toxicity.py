"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot capture interactions, such as an insult and a group name being more toxic together than either
is alone. Latent factors model these interactions for every pair of terms without enumerating the pairs.

Terms are case-folded words and their three-, four- and five-character prefixes, so inflected forms share features.
Each term is hashed to 32 bits. The most discriminative and most frequent hashes get dedicated features, and the rest
share a fixed number of hash buckets, so every term has a weight and factors. The model is trained on a bounded
sample, and scoring is a single pass over the full texts with no shuffle.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from finsheet.functions.sql import aliased_columns
from finsheet.llm.batches import apply_arrow_udf, to_flat_bytes, sanitize_text
from finsheet.llm.factorization_machine import FactorizationMachine, SparseRowMatrix
from finsheet.llm.labels import get_valid_labels
from finsheet.llm.words import ID_BYTES, WordwiseEncoder
from finsheet.session import materialize

STEM_LENGTHS = (3, 4, 5)
PIVOT_TERMS = 300
SIGNATURE_TERMS = 16
NUM_HASH_BUCKETS = 2**18

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_TERM_COUNTS_SCHEMA = "struct<slots: array<int>, values: array<float>>"


@dataclass
class Vocabulary:
    """A feature mapping with one index for each of ``terms``, followed by hash buckets for all other terms.

    A feature's scale increases with the strength of its association with either class.
    """

    terms: np.ndarray
    scales: np.ndarray

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return sparse features with sublinear term frequency scaling and mild length normalization."""
        rows, terms, lengths = _extract_term_occurrences(texts)
        indices = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        indices = np.where(
            indices >= 0, indices, len(self.terms) + terms % NUM_HASH_BUCKETS
        )
        packed_keys, counts = np.unique(rows << 32 | indices, return_counts=True)
        rows, indices = packed_keys >> 32, packed_keys.astype(np.int32)
        values = (
            np.log2(1 + counts)
            * self.scales[indices]
            * ((1 + lengths / PIVOT_TERMS) ** -0.25)[rows]
        )
        list_arrays = [
            _group_values_by_row(rows, column, len(texts))
            for column in (indices, values.astype(np.float32))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] based only on the row's text. Null and empty texts get the bias-only score."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score = apply_arrow_udf(
            docs,
            lambda texts: broadcast_model.value._scores(texts),
            "double",
            sanitize_text(),
        )
        return docs.withColumn("score", score)

    def _scores(self, texts: pa.Array) -> pa.Array:
        indices, values = self.vocabulary.count(texts).flatten()
        arrays = (
            indices.value_lengths(),
            indices.flatten(),
            values.flatten().cast(pa.float64()),
        )
        return pa.array(
            self.machine.probabilities(
                SparseRowMatrix(*(array.to_numpy() for array in arrays))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    rank: int = 8,
    steps: int = 800,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``label`` (1 = toxic); see ``get_valid_labels``.

    Up to ``max_examples`` documents are sampled by id hash and used with all their terms, so training memory scales
    with the sample rather than the corpus. Up to ``max_terms`` terms get dedicated features, and the rest share
    ``NUM_HASH_BUCKETS`` buckets. Duplicates and near-duplicates count once. If the sample has only one class, the model
    gives every text that class's score. If the sample is empty, it scores every text as harmless.
    """
    valid_labels = get_valid_labels(labels).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = texts.join(broadcast(sampled_labels), "doc_id")
    terms = apply_arrow_udf(docs, _extract_distinct_terms, "array<int>", col("text"))
    doc_terms = materialize(sample.select("doc_id", "label", terms.alias("terms")))
    # Deduplicate on each text's smallest term hashes, a MinHash signature that near-duplicates usually share.
    deduplicated = doc_terms.groupBy("label", F.slice("terms", 1, SIGNATURE_TERMS)).agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = materialize(deduplicated.select("doc_id", "label").distinct())
    num_examples, num_toxic = deduplicated.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_toxic in (0, num_examples):
        empty_vocabulary = Vocabulary(np.zeros(0, np.int32), np.zeros(NUM_HASH_BUCKETS))
        return ToxicityModel(
            empty_vocabulary,
            FactorizationMachine(
                5.0 if num_toxic else -5.0, np.zeros((NUM_HASH_BUCKETS, 1 + rank))
            ),
        )

    doc_terms = doc_terms.join(broadcast(deduplicated), "doc_id", "semi")
    vocabulary = _build_vocabulary(doc_terms, num_toxic / num_examples, max_terms)
    features = texts.join(broadcast(deduplicated), "doc_id").select(
        "doc_id",
        "label",
        apply_arrow_udf(docs, vocabulary.count, _TERM_COUNTS_SCHEMA, col("text")).alias(
            "counted"
        ),
    )
    table = features.dropDuplicates(["doc_id"]).toArrow()
    order = pc.sort_indices(table["doc_id"]).to_numpy()
    # Use zero-copy views of the Arrow table to avoid holding the features in memory twice.
    indices, values = (
        [row[name].values.to_numpy() for row in table["counted"]]
        for name in ("slots", "values")
    )
    lengths = np.array([len(row) for row in indices])

    def get_features(rows: np.ndarray) -> SparseRowMatrix:
        arrays = (
            np.concatenate([column[row] for row in order[rows]])
            for column in (indices, values)
        )
        return SparseRowMatrix(lengths[order[rows]], *arrays)

    targets = table["label"].to_numpy()[order]
    model = FactorizationMachine.fit(
        get_features, targets, len(vocabulary.scales), rank, steps
    )
    return ToxicityModel(vocabulary, model)


def _build_vocabulary(
    doc_terms: DataFrame, toxic_fraction: float, max_terms: int
) -> Vocabulary:
    """Split the dedicated features evenly between the most discriminative terms (by G-test) and the most frequent.

    Frequent terms get their own features because they would otherwise dominate a hash bucket.
    """
    counts = doc_terms.select("label", explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        *aliased_columns(
            toxic="count_if(label = 1)", harmless="count_if(label = 0)", docs="count(*)"
        )
    )
    priors = {"toxic": toxic_fraction, "harmless": 1 - toxic_fraction}
    g_test = " + ".join(
        f"{name} * ln(greatest({name}, 1) / (docs * {prior}D))"
        for name, prior in priors.items()
    )
    counts = materialize(counts.filter("docs > 1").withColumn("g_test", expr(g_test)))
    discriminative, frequent = (
        counts.orderBy(desc(metric), "term").limit(max_terms // 2)
        for metric in ("g_test", "docs")
    )
    selected = discriminative.union(frequent).distinct().toArrow().sort_by("term")
    bucketed = counts.join(broadcast(discriminative.union(frequent)), "term", "anti")
    bucketed = (
        bucketed.groupBy(pmod("term", lit(NUM_HASH_BUCKETS)).alias("bucket"))
        .sum(*priors)
        .toArrow()
    )
    bucket_counts = {
        name: np.bincount(
            bucketed["bucket"], bucketed[f"sum({name})"], NUM_HASH_BUCKETS
        )
        for name in priors
    }
    toxic, harmless = (
        np.r_[selected[name].to_numpy(), bucket_counts[name]] / prior + 4
        for name, prior in priors.items()
    )
    return Vocabulary(
        selected["term"].to_numpy(), 0.25 + np.abs(np.log(toxic / harmless)) / 2
    )


def _hash_terms(pieces: list[str]) -> Iterator[bytes]:
    for piece in pieces:
        words = _WORD_PATTERN.findall(piece.casefold())
        terms = words + [
            f"{word[:length]}-"
            for word in words
            for length in STEM_LENGTHS
            if len(word) > length
        ]
        yield struct.pack(f"<{len(terms)}I", *map(crc32, map(str.encode, terms)))


_term_hash_encoder = WordwiseEncoder(lambda: _hash_terms)


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence, and the term count of each row."""
    data, offsets = to_flat_bytes(_term_hash_encoder(texts))
    lengths = np.diff(offsets) // ID_BYTES
    return np.repeat(np.arange(len(texts)), lengths), data.view("<i4"), lengths


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    rows, terms, _ = _extract_term_occurrences(texts)
    packed_keys = np.sort(rows << 32 | terms.view("<u4"))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return _group_values_by_row(
        packed_keys >> 32, packed_keys.astype(np.int32), len(texts)
    )


def _group_values_by_row(
    rows: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )

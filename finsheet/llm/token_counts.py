"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

Texts are scanned once, and only per-length counts are shuffled. A corpus of T tokens has at most sqrt(2 T) + 1 distinct
lengths, so the histogram is small. All other statistics are derived from its suffix sums without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from finsheet.llm.batches import apply_arrow_udf, to_flat_bytes, sanitize_text
from finsheet.llm.tokenizing import make_text_encoder
from finsheet.llm.words import ID_BYTES
from finsheet.operators.ordered import before_each_row
from finsheet.session import materialize


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text, or 0 if the text is null or empty."""
    encode = make_text_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(to_flat_bytes(encode(texts))[1]) // ID_BYTES)

    return docs.withColumn(
        "n_tokens", apply_arrow_udf(docs, count_tokens, "long", sanitize_text())
    )


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count documents (``n_docs``) per length (``n_tokens``). Only the text is used, and duplicates are counted."""
    return (
        with_token_counts(docs, tokenizer_path)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram or a union of histograms. An empty corpus produces no rows.

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length.
    - ``truncated_tokens``: tokens retained if every document is truncated to this length.
    - ``first_limit``: from this context limit up to ``n_tokens``, each increment retains ``docs_at_least`` more tokens.
    - ``quantile``: fraction of documents of at most this length.
    - ``total_docs``, ``total_tokens``: corpus totals.
    """
    counts = materialize(
        histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )
    total_docs, total_tokens = counts.selectExpr(
        "sum(n_docs)", "sum(n_docs * n_tokens)"
    ).first()
    running_totals = before_each_row(
        counts.withColumn("corpus", lit(0)),
        ["corpus"],
        ["n_tokens"],
        docs_below=("sum", "n_docs"),
        tokens_below=("sum", "n_docs * n_tokens"),
        next_shorter=("max", "n_tokens"),
    )
    corpus_totals = {
        "total_docs": lit(total_docs).cast("long"),
        "total_tokens": lit(total_tokens).cast("long"),
    }
    return running_totals.withColumns(corpus_totals).selectExpr(
        "n_tokens",
        "n_docs",
        "total_docs - docs_below AS docs_at_least",
        "total_tokens - tokens_below AS tokens_at_least",
        "tokens_below + (total_docs - docs_below) * n_tokens AS truncated_tokens",
        "coalesce(next_shorter + 1, 0) AS first_limit",
        "(docs_below + n_docs) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def compute_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share`` in [0, 1], return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded = profile.withColumn(
        "share", explode(lit([Decimal(str(p)) for p in probabilities]))
    )
    rank = "greatest(ceil(share * total_docs), 1)"
    docs_below = "total_docs - docs_at_least"
    return exploded.filter(f"{rank} - ({docs_below}) BETWEEN 1 AND n_docs").selectExpr(
        "double(share) AS share", "n_tokens"
    )


def compute_truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the retained tokens, lost tokens and truncated documents for each non-negative ``context_limit``."""
    exploded = profile.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    matched = exploded.filter(
        "context_limit >= first_limit AND (context_limit <= n_tokens OR docs_at_least = n_docs)"
    )
    kept_tokens_expr = (
        "truncated_tokens - greatest(n_tokens - context_limit, 0) * docs_at_least"
    )
    return matched.selectExpr(
        "context_limit",
        f"{kept_tokens_expr} AS kept_tokens",
        f"total_tokens - ({kept_tokens_expr}) AS lost_tokens",
        "docs_at_least - if(context_limit >= n_tokens, n_docs, 0) AS truncated_docs",
    )

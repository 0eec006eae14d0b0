from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from finsheet.llm.queries import BYTE_TOKENIZER, token_length_histogram, tokenizer_path
from finsheet.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_quantiles,
    compute_truncated_totals,
)
from tests.llm.corpus import make_edge_case_rows


def get_expected_token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return np.array(
        [len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts]
    )


def test_profile_counts_truncated_totals_and_quantiles_are_exact(
    odd_docs, as_on_a_cluster
):
    lengths = get_expected_token_counts(text for _, text in make_edge_case_rows())
    profile = compute_length_profile(
        compute_length_histogram(odd_docs, tokenizer_path(BYTE_TOKENIZER))
    )
    rows = profile.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths.tolist())
    for row in rows:
        tail_lengths = lengths[lengths >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            tail_lengths.sum(),
        )
        assert row.truncated_tokens == np.minimum(lengths, row.n_tokens).sum()
        assert row.quantile == pytest.approx((lengths <= row.n_tokens).mean())
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())

    limits = [*range(1200), int(lengths.max()), 10**12]
    retained_tokens = {limit: np.minimum(lengths, limit).sum() for limit in limits}
    expected = [
        (
            limit,
            retained_tokens[limit],
            lengths.sum() - retained_tokens[limit],
            (lengths > limit).sum(),
        )
        for limit in limits
    ]
    assert (
        sorted(map(tuple, compute_truncated_totals(profile, limits).collect()))
        == expected
    )
    probabilities = [0, 0.01, 0.25, 0.5, 0.9, 0.999, 1]
    expected = [
        (p, np.quantile(lengths, p, method="inverted_cdf")) for p in probabilities
    ]
    assert (
        sorted(map(tuple, compute_quantiles(profile, probabilities).collect()))
        == expected
    )


def test_profile_merges_partial_histograms(spark):
    partial_histograms = spark.createDataFrame(
        [(3, 2), (5, 1), (3, 4)], "n_tokens long, n_docs long"
    )
    assert sorted(
        row[:5] for row in compute_length_profile(partial_histograms).collect()
    ) == [(3, 6, 7, 23, 21), (5, 1, 1, 5, 23)]


def test_empty_corpus_has_an_empty_profile(no_docs):
    profile = compute_length_profile(
        compute_length_histogram(no_docs, tokenizer_path(BYTE_TOKENIZER))
    )
    assert (
        profile.collect()
        == compute_quantiles(profile, [0.5]).collect()
        == compute_truncated_totals(profile, [8]).collect()
        == []
    )


def test_query_counts_all_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    lengths = get_expected_token_counts(
        doc.text
        for doc in spark.read.parquet(f"{input_dir}/documents.parquet").collect()
    )
    assert {
        row.n_tokens: row.n_docs
        for row in token_length_histogram(spark, input_dir).collect()
    } == Counter(lengths)

import hashlib
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from finsheet.llm import bpe, words
from finsheet.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    tokenizer_path,
)
from finsheet.llm.tokenizing import make_text_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows, prose

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t  　\u0085'sd1Σé́.", "  ", "'ll", "<|endoftext|>", "The", "ß,", "É!"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map(
        "".join
    ),
    min_size=1,
    max_size=5,
)


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_matches_tokenizer(encode, tokenizer):
    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(TEXTS)
    def compare(texts):
        assert encode(pa.array(texts)).to_pylist() == [
            encode_to_bytes(tokenizer, text) for text in texts
        ]

    compare()


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def merges(path):
    return bpe.MergeRules(json.loads(Path(path).read_text(encoding="utf-8")))


def test_encode_matches_reference_for_arbitrary_text(merges, library, monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 20)
    assert_matches_tokenizer(words.WordwiseEncoder(lambda: merges.encode_all), library)


@pytest.mark.parametrize("length", [127, 128, 129, 100_000])
def test_encode_matches_reference_for_long_words(merges, library, length):
    letters = "".join(filter(str.isalpha, prose(0, length)))
    texts = [letters[:length], "a" * length, "=" * length, "\n" * length, "10" * length]
    assert list(merges.encode_all(texts)) == [
        encode_to_bytes(library, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_wordwise_encoder_matches_reference(spark, name):
    encode = make_text_encoder(spark, tokenizer_path(name))
    assert isinstance(encode, words.WordwiseEncoder)
    assert_matches_tokenizer(encode, Tokenizer.from_file(tokenizer_path(name)))


def test_fallback_encodes_full_text_without_truncation(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer.normalizer = normalizers.Strip()
    expected = [encode_to_bytes(tokenizer, text) for text in texts]
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "stripping.json"))
    assert (
        make_text_encoder(spark, str(tmp_path / "stripping.json"))(
            pa.array(texts)
        ).to_pylist()
        == expected
    )


def test_round_trip_handles_edge_case_rows(odd_docs, no_docs, path, library):
    result = bpe.decode(bpe.encode(odd_docs, path), path)
    assert result.columns == odd_docs.columns
    actual = Counter(
        (row.doc_id, bytes(row.token_ids), row.decoded) for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, encode_to_bytes(library, text), text or "")
        for doc_id, text in make_edge_case_rows()
    )
    assert bpe.decode(bpe.encode(no_docs, path), path).collect() == []


def test_decode_matches_reference_for_arbitrary_ids(spark, path, library):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(limit, size=20).tolist()
        for limit in (256, 50_300)
        for _ in range(50)
    ] + [[50256, 2**31]]
    df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)],
        "token_ids binary",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(df, path).collect()] == [*expected, ""]


def test_rejects_unsupported_tokenizer(no_docs):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.encode(no_docs, tokenizer_path(WORD_TOKENIZER))


def test_round_trip_query_returns_expected_digests(spark, data_dir, library):
    input_dir = str(data_dir / "sf0.001")
    expected = []
    for doc in spark.read.parquet(f"{input_dir}/documents.parquet").collect():
        ids = encode_to_bytes(library, doc.text)
        expected.append(
            (
                doc.doc_id,
                len(ids) // 4,
                *(hashlib.sha256(x).hexdigest() for x in (ids, doc.text.encode())),
            )
        )
    result = bpe_round_trip(spark, input_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from finsheet.llm.packing import pack_documents, build_chunk_index
from finsheet.llm.queries import WORD_TOKENIZER, harmonic_packing, tokenizer_path
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, get_executed_plan, prose


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.mark.parametrize("capacity, classes", [(4096, 64), (100, 6), (7, 64)])
def test_every_token_is_in_exactly_one_chunk(odd_docs, path, capacity, classes):
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in make_edge_case_rows():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )
    sequences = pack_documents(odd_docs, path, 2, capacity, classes).collect()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            offset += chunk.length
            chunk_tokens = enumerate(token_ids[chunk.offset : offset], chunk.start)
            actual.update(
                (chunk.doc_id, chunk.doc_tokens, position, token)
                for position, token in chunk_tokens
            )
        assert 0 < offset == sequence.n_tokens == len(token_ids) <= capacity
        if (k := sequence.size_class) not in (None, classes):
            assert [capacity // chunk.length for chunk in sequence.pieces] == [k] * k
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_splitting_documents_reduces_padding(spark, path):
    rng = random.Random(0)
    docs = spark.createDataFrame(
        [(n, prose(n, rng.randint(1, 900))) for n in range(600)], DOCS_SCHEMA
    ).coalesce(1)
    without_splits, with_splits = (
        pack_documents(docs, path, 2, cut_cost=cost).drop("token_ids").collect()
        for cost in (math.inf, 16)
    )
    assert sum(len(sequence.pieces) for sequence in without_splits) == 600
    assert len(with_splits) < len(without_splits)
    assert sum(sequence.n_tokens for sequence in with_splits) > 0.98 * 4096 * len(
        with_splits
    )


def test_packing_avoids_shuffle_and_is_independent_of_row_order(spark, path):
    rows = [(n, prose(n, 10 * n)) for n in range(40)]
    forward, backward = (
        pack_documents(
            spark.createDataFrame(input_rows, DOCS_SCHEMA).coalesce(1), path, 2, 256
        )
        for input_rows in (rows, rows[::-1])
    )
    assert "Exchange" not in get_executed_plan(forward)
    assert forward.collect() == backward.collect()


def test_empty_input_returns_no_sequences(no_docs, path):
    assert build_chunk_index(pack_documents(no_docs, path, 2)).collect() == []


def test_query_returns_checksum_of_each_chunk(spark, data_dir, path):
    input_dir = str(data_dir / "sf0.001")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").collect()
    tokens_by_doc = {
        doc.doc_id: np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc in docs
    }
    chunks = harmonic_packing(spark, input_dir)
    column_names = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert chunks.dtypes[:7] == [(name, "bigint") for name in column_names]
    chunks = chunks.collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    assert all(
        c.ids_crc32 == zlib.crc32(tokens_by_doc[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from finsheet.llm.queries import WORD_TOKENIZER, read_table, tokenizer_path
from finsheet.session import materialize
from tests.llm.corpus import make_edge_case_rows, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    input_dir = str(data_dir / "sf0.01")
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    sequences = corpus_pipeline.run(spark, input_dir).collect()
    tables = [read_table(spark, input_dir, "documents"), *stage_outputs[:-1]]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    docs, non_toxic, high_quality, deduplicated, redacted = (
        {row.doc_id: row for row in table.collect()} for table in tables
    )
    labels = read_table(spark, input_dir, "labels").collect()

    assert (
        deduplicated.items() < high_quality.items() < non_toxic.items() < docs.items()
    )
    assert np.mean([(row.doc_id in non_toxic) != row.toxic for row in labels]) > 0.98
    assert (
        np.mean(
            [
                (row.doc_id in high_quality) == row.quality
                for row in labels
                if row.doc_id in non_toxic
            ]
        )
        > 0.98
    )
    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        > 0.8 * len(high_quality)
    )
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    packed = {doc_id: {} for doc_id in redacted}
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        for chunk in sequence.pieces:
            packed[chunk.doc_id][chunk.start] = token_ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    for doc_id, chunks in packed.items():
        expected = [
            *tokenizer.encode(redacted[doc_id].text, add_special_tokens=False).ids,
            2,
        ]
        assert [
            token for start in sorted(chunks) for token in chunks[start]
        ] == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    # The name and email address are synthetic.
    rows = [
        (*row, None, None, None)
        for row in [*make_edge_case_rows(), (99, "Ask Mrs Bo at bo@a.example")]
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    input_dir = str(data_dir / "sf0.001")
    assert (
        materialize(stage(spark, materialize(docs.limit(0)), input_dir)).collect() == []
    )
    result = materialize(stage(spark, materialize(docs), input_dir))
    if name == "packing":
        assert {chunk.doc_id for row in result.collect() for chunk in row.pieces} == {
            row[0] for row in rows
        }
        return
    assert result.dtypes == docs.dtypes
    changed = list((Counter(result.collect()) - Counter(docs.collect())).elements())
    if name == "personal_data":
        assert result.count() == len(rows)
        assert [(row.doc_id, row.n_chars) for row in changed] == [
            (99, len(changed[0].text))
        ]
    else:
        assert changed == [] and not result.isEmpty()

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from finsheet.llm import fingerprints
from tests.llm.corpus import (
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_clashing_columns,
)


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def estimate_similarities(spark, pairs, k):
    a, b = col("a"), col("b")
    sketches = {"a": fingerprints.sketch(a, k), "b": fingerprints.sketch(b, k)}
    df = spark.createDataFrame(pairs, "a string, b string").withColumns(sketches)
    similarity_cols = fingerprints.estimate_jaccard(
        a, b, k
    ), fingerprints.estimate_containment(a, b, k)
    return np.array(
        df.select(
            *similarity_cols, fingerprints.estimate_distinct_shingles(a, k)
        ).collect(),
        float,
    )


def compute_exact_similarities(pairs):
    def compute_metrics(a, b):
        return (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        )

    return np.array([compute_metrics(shingles(a), shingles(b)) for a, b in pairs])


def test_estimates_are_exact_below_sketch_capacity(spark):
    text = prose(0, 40)
    pairs = [(text, text + " more words"), (text.upper(), text.replace(" ", " \t"))]
    pairs += [(None, " "), ("", text), (text, None)]
    pairs += [
        ("two words", "Two  words"),
        ("two words", "words two"),
        ("again " * 999, "again " * 5),
    ]
    assert estimate_similarities(spark, pairs, 64) == pytest.approx(
        compute_exact_similarities(pairs)
    )


def test_estimates_are_unbiased_at_sketch_capacity(spark):
    prefixes = {n: prose(n, 20 * n) for n in range(1, 80)}
    pairs = [
        (f"{text} {prose(f'a{n}', 900)}", f"{text} {prose(f'b{n}', 400)}")
        for n, text in prefixes.items()
    ]
    estimated = estimate_similarities(spark, pairs, 128)
    exact = compute_exact_similarities(pairs)
    errors = np.c_[estimated[:, :2] - exact[:, :2], estimated[:, 2] / exact[:, 2] - 1]
    assert (np.abs(errors.mean(axis=0)) < [0.015, 0.015, 0.03]).all()
    assert (errors.std(axis=0) < [0.06, 0.06, 0.12]).all()


def test_merged_partial_sketches_match_full_text_sketch(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "MERGE_FAN_IN", 3)
    words = prose(0, 3004).split()
    chunks = [
        (key, " ".join(words[i : i + 104]))
        for i in range(0, 3000, 100)
        for key in (1, None)
    ]
    rows = [*chunks, (1, None), (2, " ".join(words))]
    sketched = fingerprints.with_sketch(
        with_clashing_columns(spark.createDataFrame(rows, "branch int, text string"))
    )
    merged = dict(fingerprints.merge_sketches_by_key(sketched, ["branch"]).collect())
    assert merged[1] == merged[None] == merged[2] == sorted(set(merged[2]))
    assert len(merged[2]) == fingerprints.SKETCH_SIZE
    partial_sketches = [
        fingerprints.sketch(lit(" ".join(part)))
        for part in (words[:1004], words[1000:])
    ]
    assert (
        spark.range(1)
        .select(fingerprints.merge(*partial_sketches, lit(None)))
        .first()[0]
        == merged[2]
    )


def test_edge_case_rows_are_sketched_natively_and_round_trip_through_text(
    odd_docs, no_docs
):
    sketched = fingerprints.with_sketch(odd_docs)
    assert sketched.columns == odd_docs.columns
    assert not re.search(
        "EvalPython|InPandas|InArrow|Exchange", get_executed_plan(sketched)
    )
    rows = sketched.select(
        "text", "sketch", fingerprints.from_text(fingerprints.to_text(col("sketch")))
    ).collect()
    assert [row.text for row in rows] == [text for _, text in make_edge_case_rows()]
    assert all(
        len(sketch) == min(len(shingles(text)), 64) and parsed == sketch
        for text, sketch, parsed in rows
    )
    assert (
        fingerprints.merge_sketches_by_key(
            fingerprints.with_sketch(no_docs), ["doc_id"]
        ).collect()
        == []
    )

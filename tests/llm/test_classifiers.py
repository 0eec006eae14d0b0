import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from finsheet.llm import queries
from finsheet.llm.factorization_machine import FactorizationMachine
from finsheet.llm.labels import get_valid_labels
from finsheet.llm.quality import FourierFeatures, fit_quality, fit_isotonic_regression
from finsheet.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from finsheet.llm.toxicity import fit_toxicity
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, get_executed_plan, prose

LABELS_SCHEMA = "doc_id long, label int"


def held_out_accuracy(spark, fit, examples, **options):
    docs = spark.createDataFrame(
        [(n, text) for n, (text, _) in enumerate(examples)], DOCS_SCHEMA
    )
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples) if n % 5], LABELS_SCHEMA
    )
    scored = fit(docs, labels, **options).score(docs).filter("doc_id % 5 = 0").collect()
    return np.mean([(row.score >= 0.5) == examples[row.doc_id][1] for row in scored])


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(6, 4)) / 2
    features = rng.random((5, 6))
    factors = parameters[:, 1:]
    interactions = sum(
        factors[i] @ factors[j] * features[:, i] * features[:, j]
        for i, j in combinations(range(6), 2)
    )
    expected = 1 / (1 + np.exp(-(0.3 + features @ parameters[:, 0] + interactions)))
    assert FactorizationMachine(0.3, parameters).probabilities(
        features
    ) == pytest.approx(expected)


def test_latent_factors_learn_interactions_that_linear_model_misses(spark):
    # Synthetic XOR data: a text is toxic if it insults a fictional group or praises a fictional crime.
    rng, examples = random.Random(0), []
    for n in range(1200):
        is_negative = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        opinion = rng.choice(
            ["vile", "rotten"] if is_negative else ["noble", "splendid"]
        )
        subject = rng.choice(
            ["zorbans", "quellish"] if targets_group else ["glumping", "frobbery"]
        )
        examples.append(
            (
                f"{prose(n, 4)} {opinion} {prose(-n, 4)} {subject}",
                int(is_negative == targets_group),
            )
        )
    assert held_out_accuracy(spark, fit_toxicity, examples) > 0.97
    assert held_out_accuracy(spark, fit_toxicity, examples, rank=0) < 0.7


def test_toxicity_model_learns_insults_beyond_max_terms(spark):
    # Synthetic data: random strings represent insults, far more than the max_terms that get a dedicated feature.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfgjkqvwxz", k=7)) for _ in range(61)]
    examples = [
        (f"{prose(n, 8)} {insults[n % 61] * (n % 3 == 0)}", int(n % 3 == 0))
        for n in range(1800)
    ]
    assert held_out_accuracy(spark, fit_toxicity, examples, max_terms=32) > 0.97


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(scales, 20_000, 2.0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    texts = [prose(n, 3 + n) for n in range(90)]
    labels = np.arange(90) % 3 == 0
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).repartition(5)
    model = fit_quality(
        docs,
        spark.createDataFrame(list(enumerate(map(int, labels))), LABELS_SCHEMA),
        width=40,
        penalty=0.5,
    )
    features = model.features(compute_text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(40), features.T @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected)


def test_quality_model_learns_nonlinear_decision_boundary(spark):
    lengths = [random.Random(n).choice([5, 8, 60, 90, 700, 900]) for n in range(400)]
    examples = [
        (prose(n, length), int(50 < length < 100)) for n, length in enumerate(lengths)
    ]
    assert held_out_accuracy(spark, fit_quality, examples) > 0.97


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, size=25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    rates = {
        (i, j): positives[i : j + 1].sum() / counts[i : j + 1].sum()
        for i in range(25)
        for j in range(i, 25)
    }
    expected = [
        max(min(rates[i, j] for j in range(k, 25)) for i in range(k + 1))
        for k in range(25)
    ]
    assert fit_isotonic_regression(np.arange(25), positives, counts)[
        1
    ] == pytest.approx(expected)


def test_compute_text_statistics():
    empty_stats, text_stats = (
        dict(zip(STATISTIC_NAMES, row))
        for row in compute_text_statistics(pa.array(["", "Él go go 42!\ngo\ngo"]))
    )
    assert set(empty_stats.values()) == {0}
    expected = {
        "upper_share": 1 / 18,
        "digit_share": 2 / 18,
        "word_log_count": np.log(7),
        "word_repeated_share": 3 / 6,
    }
    expected |= {
        "word_stutter_share": 2 / 6,
        "word_short_share": 1,
        "line_top_share": 1 / 3,
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)


def test_invalid_and_conflicting_labels_are_dropped(spark):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)],
        LABELS_SCHEMA,
    )
    assert sorted(map(tuple, get_valid_labels(labels).collect())) == [(1, 1), (5, 0)]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_edge_case_scores_depend_only_on_text(spark, odd_docs, fit):
    labels = spark.createDataFrame(
        [(doc_id, n % 2) for n, (doc_id, _) in enumerate(make_edge_case_rows())],
        LABELS_SCHEMA,
    )
    scored = fit(odd_docs.selectExpr("*", "'extra' AS label"), labels).score(odd_docs)
    assert scored.columns == odd_docs.columns
    assert "Exchange" not in get_executed_plan(scored)
    rows = scored.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", round(row.score, 9)) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize("fit, without_labels", [(fit_toxicity, 0), (fit_quality, 1)])
def test_empty_or_single_class_labels_give_constant_score(
    spark, no_docs, fit, without_labels
):
    docs = spark.createDataFrame([(n, prose(n, 20)) for n in range(6)], DOCS_SCHEMA)
    untrained_model = fit(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert untrained_model.score(no_docs).collect() == []
    assert {round(row.score) for row in untrained_model.score(docs).collect()} == {
        without_labels
    }
    single_class_model = fit(
        docs,
        spark.createDataFrame(
            [(n, 1 - without_labels) for n in range(3)], LABELS_SCHEMA
        ),
    )
    assert {round(row.score) for row in single_class_model.score(docs).collect()} == {
        1 - without_labels
    }


@pytest.mark.parametrize(
    "query, column, folds, fold, threshold, least_accuracy",
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.98),
        (queries.quality_scores, "quality", 4, 2, 0.7, 0.995),
    ],
)
def test_queries_are_accurate_on_held_out_labels(
    spark, data_dir, tmp_path, query, column, folds, fold, threshold, least_accuracy
):
    labels = spark.read.parquet(str(data_dir / "sf0.1/labels.parquet"))
    is_held_out = f"crc32(CAST(string(doc_id) AS binary)) % {folds} = {fold}"
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({is_held_out}, 1 - {column}, {column}) AS {column}"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "sf0.1/documents.parquet")
    result = query(spark, str(tmp_path))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result.collect()
    true_labels = dict(labels.select("doc_id", column).collect())
    assert len(rows) == spark.read.parquet(str(tmp_path / "documents.parquet")).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= least_accuracy

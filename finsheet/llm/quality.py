"""Quality scoring by kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel with a fixed-width linear model.
Its normal equations are sums over rows, so each partition computes a partial sum and Spark aggregates them: every
labelled row is used, and only one square matrix is collected. Isotonic regression then maps the ridge score to the
fraction of good documents. It is fitted on leave-one-out scores, which have a closed form for ridge regression, so
no held-out calibration set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finsheet.functions.sql import aliased_columns
from finsheet.llm.batches import (
    apply_arrow_udf,
    to_list_array,
    to_matrix,
    sanitize_text,
)
from finsheet.llm.labels import get_valid_labels
from finsheet.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from finsheet.session import materialize

ROWS_PER_BATCH = 2048
MIN_STDDEV = 0.02
# Regression targets are 0 and 1. For calibration, ridge scores are clipped to this range and binned at this step size.
SCORE_RANGE, SCORE_STEP = (-1.0, 2.0), 0.001
# Calibration is a step function and produces many ties. The ridge score is blended in at this weight to break them.
TIE_BREAK_WEIGHT = 0.001


@dataclass
class FourierFeatures:
    """Random features whose dot products approximate exp(-|x - y|^2 / (2 bandwidth^2)) for standardized x and y."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, width: int, bandwidth: float) -> FourierFeatures:
        rng = np.random.default_rng(0)
        frequencies = (
            rng.normal(0, 1 / bandwidth, (len(stddevs), width)) / stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, width))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    intercept: float
    calibration: tuple[np.ndarray, np.ndarray]
    """Ridge scores in ascending order and their calibrated probabilities."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1] that depends only on the row's text. Null or blank text scores 0."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        score = apply_arrow_udf(
            docs,
            lambda texts: broadcast_model.value._scores(texts),
            "double",
            sanitize_text(),
        )
        return docs.withColumn("score", score)

    def _scores(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        batches = np.split(
            statistics, range(ROWS_PER_BATCH, len(texts), ROWS_PER_BATCH)
        )
        ridge_scores = self.intercept + np.concatenate(
            [self.features(batch) @ self.weights for batch in batches]
        )
        scores = (1 - TIE_BREAK_WEIGHT) * np.interp(
            ridge_scores, *self.calibration
        ) + np.interp(ridge_scores, SCORE_RANGE, (0, TIE_BREAK_WEIGHT))
        return pa.array(
            np.where(
                statistics[:, STATISTIC_NAMES.index("word_log_count")] > 0,
                scores.clip(0, 1),
                0,
            )
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    width: int = 384,
    bandwidth: float = 8.0,
    penalty: float = 0.03,
) -> QualityModel:
    """Fit a model on all documents that have a ``label`` (1: good), joined on ``doc_id``; see ``get_valid_labels``.

    ``width`` is the number of Fourier features and ``penalty`` the L2 penalty. Documents are not deduplicated.
    With single-class training data every text scores as that class; with no training data every text scores as good.
    """
    statistics_col = apply_arrow_udf(
        docs,
        lambda texts: to_list_array(compute_text_statistics(texts)),
        "array<double>",
        sanitize_text(),
    )
    examples = materialize(
        docs.select("doc_id", statistics_col.alias("statistics")).join(
            get_valid_labels(labels), "doc_id"
        )
    )
    stddev_sql = ", ".join(
        f"stddev_pop(statistics[{index}])" for index in range(len(STATISTIC_NAMES))
    )
    intercept, stddevs = examples.selectExpr(
        "coalesce(avg(label), 1)", f"array({stddev_sql})"
    ).first()
    stddevs = np.fmax(np.array(stddevs, float).round(9), MIN_STDDEV)
    features = FourierFeatures.draw(stddevs, width, bandwidth)

    equations = _compute_normal_equations(examples, features, intercept)
    gram_inverse = np.linalg.inv(equations[:, :width] + penalty * np.eye(width))
    weights = gram_inverse @ equations[:, width]
    score_bins = _compute_leave_one_out_scores(
        examples, features, weights, intercept, gram_inverse
    )
    calibration = (
        fit_isotonic_regression(*score_bins)
        if len(score_bins[0])
        else (np.zeros(1), np.ones(1))
    )
    return QualityModel(features, weights, intercept, calibration)


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-decreasing rates to ``positives / totals`` over ascending ``scores`` by pooling adjacent violators."""
    pools = []
    for pool in np.c_[positives, totals, np.ones_like(totals)].astype(float):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_totals, pool_sizes = np.array(pools).T
    return scores, np.repeat(pooled_positives / pooled_totals, pool_sizes.astype(int))


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(start, ROWS_PER_BATCH)
            yield features(to_matrix(chunk["statistics"])), chunk["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, intercept: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for features Z and centred labels y."""
    width = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for feature_matrix, labels in _iter_feature_batches(batches, features):
            total += feature_matrix.T @ np.c_[feature_matrix, labels - intercept]
        yield pa.record_batch(
            {"equation": np.arange(width), "terms": to_list_array(total)}
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = to_matrix(partial_sums["terms"]).sum(axis=0, keepdims=True)
        return pa.table(
            {"equation": partial_sums["equation"][:1], "terms": to_list_array(terms)}
        )

    schema = "equation long, terms array<double>"
    # Coalesce to one partition per core, since each partition emits a full matrix regardless of its row count.
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    summed = (
        coalesced.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
    )
    equations = np.zeros((width, width + 1))
    for equation, terms in summed.collect():
        equations[equation] = terms
    return equations


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    intercept: float,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin the examples by leave-one-out score and return each bin's score, positive count and total count."""
    broadcast_inverse = examples.sparkSession.sparkContext.broadcast(gram_inverse)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _iter_feature_batches(batches, features):
            leverage = (
                (feature_matrix @ broadcast_inverse.value) * feature_matrix
            ).sum(axis=1)
            scores = (intercept + feature_matrix @ weights - leverage * labels) / (
                1 - leverage
            )
            yield pa.record_batch(
                {
                    "step": np.rint(scores.clip(*SCORE_RANGE) / SCORE_STEP),
                    "label": labels,
                }
            )

    score_bins = examples.mapInArrow(score_partition, "step double, label int").groupBy(
        "step"
    )
    histogram = (
        score_bins.agg(*aliased_columns(good="sum(label)", rows="count(*)"))
        .toArrow()
        .sort_by("step")
    )
    return (
        histogram["step"].to_numpy() * SCORE_STEP,
        histogram["good"].to_numpy(),
        histogram["rows"].to_numpy(),
    )

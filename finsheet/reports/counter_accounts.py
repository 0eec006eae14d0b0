"""Predict the counter account of a cash ledger line from previously booked lines.

The model is a back-off classifier. It stores the most frequent account for each context, and predicts from a
line's most specific context that meets the minimum support. Training takes two aggregations and the model is
a table, so neither has to fit on one machine, and results are deterministic.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sql import literal, aliased_columns
from finsheet.functions.text import normalize_nfc, normalize_code, normalize_text, trim
from finsheet.operators.lookup import Lookup
from finsheet.plans.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_TRAIN_BEFORE = date(2026, 1, 1)

# Back-off contexts from most to least specific, as (feature columns, minimum support in training rows).
CONTEXTS = (
    (("phrase", "side", "partner_kind"), 5),
    (("opening", "side", "partner_kind"), 3),
    (("opening",), 1),
    (("side", "partner_kind"), 3),
    ((), 1),
)

_BOOKED_ACCOUNT = f"nullif({trim('reciprocal_account')}, '')"


def counter_account_model(
    spark: SparkSession,
    source_dir: str,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    **settings,
) -> DataFrame:
    """Train on labeled lines posted before ``train_before`` and predict an account for all remaining lines.

    Writes the model to ``counter_account_model``, its predictions to ``counter_account_suggestions``, and its
    accuracy on the labeled holdout lines to ``counter_account_accuracy``.
    """
    workspace = Workspace(spark, source_dir, **settings)
    ledger_df = workspace.input("stored_ledger").selectExpr(
        "*", f"{_BOOKED_ACCOUNT} AS booked_account"
    )
    is_training = f"coalesce(booked_account IS NOT NULL AND posting_date < {literal(train_before)}, false)"
    with workspace.warehouse.transaction() as tx:
        model_df = tx.overwrite(
            "counter_account_model", train(ledger_df.filter(is_training))
        )
        predictions_df = predict(model_df, ledger_df.filter(f"NOT {is_training}"))
        predictions_df = tx.overwrite(
            "counter_account_suggestions",
            predictions_df.select(
                "row_key", "company_id", "booked_account", "predicted_account"
            ),
        )
        metric_exprs = aliased_columns(
            booked_lines="count(booked_account)",
            accuracy="avg(int(booked_account = predicted_account))",
        )
        metrics = tx.overwrite(
            "counter_account_accuracy", predictions_df.agg(*metric_exprs)
        ).first()
    log.info(
        "accuracy %s on %d booked lines not trained on",
        metrics.accuracy,
        metrics.booked_lines,
    )
    return predictions_df


def train(ledger_df: DataFrame) -> DataFrame:
    """Return the most frequent ``booked_account`` per context with enough support. Ties go to the lowest code."""
    stack_args = ", ".join(
        f"context_{level}, {min_support}"
        for level, (_, min_support) in enumerate(CONTEXTS)
    )
    return (
        _with_contexts(ledger_df)
        .selectExpr(
            "booked_account",
            f"stack({len(CONTEXTS)}, {stack_args}) AS (context, needed)",
        )
        .groupBy("context", "needed", "booked_account")
        .count()
        .groupBy("context", "needed")
        .agg(
            *aliased_columns(
                account="min(struct(-count, booked_account)).booked_account",
                seen="sum(count)",
            )
        )
        .filter("seen >= needed")
        .drop("needed")
    )


def predict(model_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add ``predicted_account`` using a saved model."""
    account_lookup = Lookup(model_df, "context")
    scored_df = _with_contexts(ledger_df)
    for level in range(len(CONTEXTS)):
        scored_df = account_lookup.attach(
            scored_df,
            f"context_{level}",
            ["row_key"],
            **{f"account_{level}": "account"},
        )
    candidate_cols = ", ".join(f"account_{level}" for level in range(len(CONTEXTS)))
    return scored_df.selectExpr(
        *ledger_df.columns, f"coalesce({candidate_cols}) AS predicted_account"
    )


def _with_contexts(ledger_df: DataFrame) -> DataFrame:
    """Add a hashed context column for each back-off level.

    ``phrase`` is the description with numbers masked; ``partner_kind`` is the partner code before its first digit.
    """
    normalized_df = ledger_df.withColumn("composed", normalize_nfc("description"))
    features_df = normalized_df.selectExpr(
        "*", f"coalesce({normalize_text('composed')}, '') AS words"
    ).selectExpr(
        "*",
        "regexp_replace(words, '[0-9]+', '0') AS phrase",
        "substring_index(words, ' ', 2) AS opening",
        "concat(if(debit_amount != 0, 'in', '-'), if(credit_amount != 0, 'out', '-')) AS side",
        f"coalesce(regexp_extract({normalize_code('partner_code')}, '^[^0-9]*', 0), '-') AS partner_kind",
    )
    hash_exprs = [
        f"xxhash64({', '.join([str(level), *feature_cols])}) AS context_{level}"
        for level, (feature_cols, _) in enumerate(CONTEXTS)
    ]
    return features_df.selectExpr(*ledger_df.columns, *hash_exprs)

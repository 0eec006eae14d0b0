"""Label validation and fold assignment for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return expr(
        f"crc32(CAST(CAST(doc_id AS string) AS binary)) % {num_folds} <=> {fold}"
    )


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, non-binary labels and ids with conflicting labels."""
    valid = labels.selectExpr("doc_id", "try_cast(label AS double) AS label").filter(
        "label IN (0, 1)"
    )
    consistent = (
        valid.dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return consistent.withColumn("label", col("label").cast("int"))

"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized to the cluster's shared storage, so
losing an executor does not recompute earlier stages. ``sf_dir`` is the input directory described in
``finsheet.llm.queries``; both classifiers are trained on its labelled documents.

Every stage except the last preserves its input columns, regardless of their names or null values. All stages
accept empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from finsheet.llm import queries
from finsheet.llm.packing import pack_documents
from finsheet.llm.quality import QualityModel
from finsheet.llm.simhash import drop_near_duplicates
from finsheet.llm.surrogates import replace_personal_data
from finsheet.llm.toxicity import ToxicityModel
from finsheet.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are scored as having no terms; duplicate rows get the same score."""
    return _filter_by_score(
        docs,
        queries.train_toxicity_model(spark, sf_dir),
        col("score") < queries.TOXIC_FROM,
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including all null and blank texts. Duplicate rows get the same score."""
    return _filter_by_score(
        docs,
        queries.train_quality_model(spark, sf_dir),
        col("score") >= queries.GOOD_FROM,
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest id. Null and blank texts form one group."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, keeping all rows and updating ``n_chars`` where the text changes."""
    replaced_df = replace_personal_data(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    updated_document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_document = updated_document.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("replacements") > 0, updated_document).otherwise(
        col("document")
    )
    return replaced_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ids and pieces. Null or empty text yields only the end token."""
    tokenizer = queries.tokenizer_path(queries.WORD_TOKENIZER)
    return pack_documents(
        docs, tokenizer, queries.END_OF_DOCUMENT, queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_dedup", drop_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_by_score(
    docs: DataFrame, model: ToxicityModel | QualityModel, condition: Column
) -> DataFrame:
    return (
        model.score(docs.select("text", struct("*").alias("document")))
        .filter(condition)
        .select("document.*")
    )

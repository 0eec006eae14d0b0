"""Queries that run the operators with production settings on the full tables of an input directory.

The directory holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label) as ``<name>.parquet``. Tokenizer files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from finsheet.llm import bpe
from finsheet.llm.embedding_dedup import find_near_duplicate_vectors
from finsheet.llm.labels import in_fold
from finsheet.llm.packing import pack_documents, build_chunk_index
from finsheet.llm.page_differencing import extract_main_text
from finsheet.llm.quality import QualityModel, fit_quality
from finsheet.llm.simhash import find_near_duplicate_groups
from finsheet.llm.surrogates import replace_personal_data
from finsheet.llm.token_counts import compute_length_histogram, compute_length_profile
from finsheet.llm.toxicity import ToxicityModel, fit_toxicity
from finsheet.llm.words import ID_BYTES

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 2
SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE = 3, 2
TOXIC_FROM, GOOD_FROM = 0.5, 0.7
# (number of folds, held-out fold). Labels in the held-out fold are excluded from training to evaluate accuracy.
TOXICITY_HELD_OUT = (5, 0)
QUALITY_HELD_OUT = (4, 2)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return f"{directory}/{name}"


def train_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a model on the documents and their ``toxic`` labels, excluding the held-out fold."""
    labels = _read_training_labels(spark, source_dir, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train a model on the documents and their ``quality`` labels, excluding the held-out fold."""
    labels = _read_training_labels(spark, source_dir, "quality", QUALITY_HELD_OUT)
    return fit_quality(read_table(spark, source_dir, "documents"), labels)


def harmonic_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_table(spark, source_dir, "documents")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return build_chunk_index(
        pack_documents(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    )


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` class and ``held_out`` flag."""
    scored = train_toxicity_model(spark, source_dir).score(
        read_table(spark, source_dir, "documents")
    )
    return _select_predictions(scored, TOXICITY_HELD_OUT, TOXIC_FROM)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` class and ``held_out`` flag."""
    scored = train_quality_model(spark, source_dir).score(
        read_table(spark, source_dir, "documents")
    )
    return _select_predictions(scored, QUALITY_HELD_OUT, GOOD_FROM)


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, source_dir, "documents"), tokenizer), tokenizer
    )
    return decoded.selectExpr(
        "doc_id",
        f"length(token_ids) div {ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_surrogates(
    spark: SparkSession, source_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's text with personal data and secrets pseudonymized, and the replacements made."""
    replaced = replace_personal_data(read_table(spark, source_dir, "documents"), key)
    return replaced.select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        "replacements",
    )


def token_length_histogram(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count, totals, quantile and truncated total for each encoded length."""
    docs = read_table(spark, source_dir, "documents")
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return compute_length_profile(compute_length_histogram(docs, tokenizer))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), least_cosine=0.98
    )


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, source_dir, "documents")
    return find_near_duplicate_groups(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def _read_training_labels(
    spark: SparkSession, source_dir: str, label_column: str, held_out: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, source_dir, "labels")
        .filter(~in_fold(*held_out))
        .selectExpr("doc_id", f"{label_column} AS label")
    )


def _select_predictions(
    scored: DataFrame, held_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

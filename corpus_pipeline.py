"""Corpus preprocessing pipeline: language filtering, near-deduplication, PII redaction and sequence packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.jobs import packed_pieces
from riskloom.llm.language_id import drop_unknown_languages
from riskloom.llm.pii import SpanClassifier, redact
from riskloom.llm.rows import unwrap_rows
from riskloom.sources.tables import read_table
from riskloom.storage import checkpoint_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop documents that match no known language.

    No document is scored by a model trained on its own text. Texts that are null or contain no letters are
    dropped, as are all rows if no document has a ``lang``. Remaining rows, including duplicates, are unchanged.
    """
    return drop_unknown_languages(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII, including null texts, are unchanged."""
    spans_df = SpanClassifier.fit(docs).find(
        docs.select(struct("*").alias("row"), "text")
    )
    redacted_df = spans_df.withColumn("text", redact(col("text"), col("spans")))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return unwrap_rows(redacted_df.select(row.alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each chunk's token ids, sequence and offset. Null text counts as empty."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs

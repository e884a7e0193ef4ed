"""Corpus processing jobs. Each takes a SparkSession and a data directory and applies one operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from riskloom.llm import chat, packing, sharding
from riskloom.llm.fingerprints import BottomKSketcher
from riskloom.llm.jaccard_join import link_documents
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.pii import SpanClassifier
from riskloom.llm.pii_detectors import DETECTORS
from riskloom.llm.pivot_search import PivotIndex, quantize
from riskloom.llm.sentence_pieces import PieceCodec, encode_texts
from riskloom.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from riskloom.sources.tables import read_table
from riskloom.storage import checkpoint_as_parquet

__all__ = [
    "pack_documents",
    "identify_languages",
    "window_conversations",
    "search_embeddings",
    "encode_documents",
    "link_near_duplicates",
    "sketch_documents",
    "find_personal_data",
    "shard_documents",
    "filter_pages",
]

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    Rule("com/", ALLOW),
    Rule("example.com/en/", BLOCK),
    Rule("www.example.com/en/", ALLOW),
    Rule("net/es/", BLOCK),
    Rule("net/fr/", BLOCK),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to the local ``TOKENIZER_DIR`` directory."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum instead of its token IDs."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks_df = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``packing_manifest`` rows with their token ``ids``, ready for ``packing.assemble_sequences``."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks_df = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checkpointed_df = checkpoint_as_parquet(
        chunks_df.withColumns(
            {"ids_crc32": crc32("ids"), "serial": monotonically_increasing_id()}
        )
    )
    # Packing sorts its rows and checkpoints them twice, so join the large ids column back afterwards.
    manifest_df = packing.pack_pieces(checkpointed_df.drop("ids"), SEQUENCE_TOKENS)
    return (
        manifest_df.hint("shuffle_hash")
        .join(checkpointed_df.select("serial", "ids"), "serial")
        .drop("serial")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of 1,024 tokens as possible."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions_df = LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def window_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training windows of complete turns, with a loss mask selecting the assistant messages."""
    return chat.format_windows(read_table(spark, data_dir, "conversations"))


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact top-k matches among all other embeddings for each ``vec_id`` divisible by ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % query_every == 0), k
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that they decode back to the original text."""
    codec = PieceCodec.load(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), codec)
    return encoded_df.select("doc_id", size("ids").alias("n_tokens"), "lossless", "ids")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard similarity >= 0.8)."""
    return link_documents(read_table(spark, data_dir, "documents"))


def sketch_documents(
    spark: SparkSession, data_dir: str, sketches: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Compute a mergeable sketch of each document's shingles and estimate its distinct shingle count."""
    sketches_df = read_table(spark, data_dir, "documents").select(
        "doc_id", sketches.sketch("text").alias("sketch")
    )
    return sketches_df.withColumn(
        "distinct_shingles", sketches.distinct_shingles(col("sketch"))
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-type counts and a SHA-256 digest of the spans marked ``certain``."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    spans_df = (
        SpanClassifier.fit(docs)
        .find(docs)
        .withColumn("certain", F.filter("spans", lambda span: span.certain))
    )
    return spans_df.select(
        "doc_id",
        *(
            count_certain_spans(detector.kind)
            for detector in DETECTORS
            if detector.certain
        ),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard after resharding to ``shards + 1``."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(manifest_df, shards).withColumn(
        "grown_shard", sharding.compute_shard_id("doc_id", shards + 1)
    )


def filter_pages(
    spark: SparkSession, data_dir: str, rules: tuple[Rule, ...] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Pages that match no rule are allowed."""
    classified_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")

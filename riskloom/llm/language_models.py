"""Score texts against per-language Kneser-Ney models of any size.

Small models are broadcast in full. Large models stay in tables: only their most frequent n-grams are broadcast,
and the rest are looked up with a join. Nothing is pruned, so both strategies produce the same scores.

A text's ``fit`` is a struct of its ``length`` in symbols and its cross-entropy under each language (``bits`` per
symbol). It is null if the text has no letters or there are no languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    log2,
    sha2,
    struct,
    unhex,
    zip_with,
)

from riskloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    configure_python_tasks,
    iter_with_memory_cleanup,
    matrix_to_list_array,
)
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.kneser_ney import KneserNeyModel, iter_ngram_chunks
from riskloom.llm.kneser_ney_tables import KneserNeyTables
from riskloom.llm.rows import skew_aware_join, unwrap_rows
from riskloom.llm.sorted_hashes import SortedHashMap
from riskloom.storage import checkpoint_as_parquet

# Approximate memory per n-gram in a SortedHashMap, and the extra memory per language for its surprisal.
NGRAM_BYTES, BITS_BYTES = 32, 4

# Maps n-gram keys to per-language surprisals and a mask of lookup misses, which are given zero bits.
NgramLookup = Callable[[np.ndarray], tuple[Iterable[np.ndarray], np.ndarray]]


def build_models(
    counts_df: DataFrame, languages: Sequence[str], broadcast_bytes: int
) -> BroadcastModels | TableBackedModels:
    """Build models for the sorted ``languages`` from a materialized table of ``lang``, ``ngram`` and ``count``."""
    if counts_df.count() * NGRAM_BYTES <= broadcast_bytes:
        return BroadcastModels(counts_df, languages)
    return TableBackedModels(
        counts_df,
        languages,
        broadcast_bytes // (NGRAM_BYTES + BITS_BYTES * len(languages)),
    )


class BroadcastModels:
    """Models that are broadcast in full, so scoring requires no shuffle."""

    def __init__(self, counts_df: DataFrame, languages: Sequence[str]):
        counts_table = counts_df.toArrow()
        language_tables = (
            counts_table.filter(pc.field("lang") == language) for language in languages
        )
        models = [
            KneserNeyModel(
                table["ngram"].to_numpy().view(np.uint64), table["count"].to_numpy()
            )
            for table in language_tables
        ]
        self._fit = _score_text(
            counts_df.sparkSession, partial(_lookup_in_models, models), len(languages)
        )

    def with_fit(self, docs: DataFrame, output_col: str) -> DataFrame:
        return docs.withColumn(output_col, self._fit)


class TableBackedModels:
    """Models stored in tables, with the surprisals of at most ``max_broadcast_ngrams`` n-grams broadcast."""

    def __init__(
        self, counts_df: DataFrame, languages: Sequence[str], max_broadcast_ngrams: int
    ):
        self._tables = KneserNeyTables(counts_df, languages)
        self._languages = len(languages)
        top_ngrams = self._tables.with_bits(
            _select_top_ngrams(counts_df, max_broadcast_ngrams)
        ).toArrow()
        ngram_index = SortedHashMap(
            top_ngrams["ngram"].to_numpy().view(np.uint64),
            np.arange(len(top_ngrams)),
            -1,
        )
        bits = (
            pc.list_flatten(top_ngrams["bits"]).to_numpy().reshape(-1, len(languages)).T
        )
        # Append a column of zeros so that lookup misses (index -1) contribute zero bits.
        lookup_fn = partial(
            _lookup_in_top_ngrams, ngram_index, np.pad(bits, [(0, 0), (0, 1)])
        )
        self._listed_fit = _score_text(
            counts_df.sparkSession, lookup_fn, len(languages)
        )

    def with_fit(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add each text's scores as ``output_col``. Duplicate texts are looked up once; ``docs`` is scanned three times."""
        text_key = unhex(sha2(text_or_empty("text"), 256)).alias("text_key")
        partial_scores_df = docs.select(text_key, self._listed_fit.alias("fit"))
        distinct_texts_df = checkpoint_as_parquet(
            partial_scores_df.groupBy("text_key").agg(
                first("fit").alias("fit"), count("*").alias("uses")
            )
        )

        misses_df = distinct_texts_df.select(
            "text_key", explode("fit.unlisted").alias("ngram")
        )
        ngram_bits_df = self._tables.with_bits(
            misses_df.groupBy("ngram").agg(count("*").alias("uses"))
        )
        bit_sums = array(
            *(
                F.sum(col("bits")[language_index])
                for language_index in range(self._languages)
            )
        )
        remaining_bits_df = (
            skew_aware_join(misses_df, ngram_bits_df, "ngram")
            .groupBy("text_key")
            .agg(bit_sums.alias("rest"))
        )

        bits = zip_with(
            "fit.bits",
            "rest",
            lambda partial_bits, remaining_bits: partial_bits
            + remaining_bits / col("fit.length"),
        )
        scores_df = (
            distinct_texts_df.withColumn("fit", col("fit").dropFields("unlisted"))
            .join(remaining_bits_df, "text_key", "left")
            .select(
                "text_key",
                "uses",
                col("fit").withField("bits", coalesce(bits, "fit.bits")).alias("fit"),
            )
        )
        joined_df = skew_aware_join(
            docs.select(struct("*").alias("row"), text_key), scores_df, "text_key"
        )
        return unwrap_rows(
            joined_df.select(col("row").withField(output_col, col("fit")).alias("row"))
        )


def _select_top_ngrams(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent n-grams, selected in whole log-frequency buckets."""
    frequency_bucket = floor(8 * log2(F.sum("count"))).alias("band")
    bucketed_df = checkpoint_as_parquet(
        counts_df.groupBy("ngram").agg(frequency_bucket)
    )
    buckets, sizes = zip(
        *sorted(bucketed_df.groupBy("band").count().collect(), reverse=True)
    )
    selected_buckets = [
        bucket
        for bucket, cumulative_size in zip(buckets, np.cumsum(sizes))
        if cumulative_size <= limit
    ]
    return bucketed_df.filter(col("band").isin(selected_buckets)).select("ngram")


def _lookup_in_models(
    models: Sequence[KneserNeyModel], keys: np.ndarray
) -> tuple[Iterable[np.ndarray], np.ndarray]:
    return (model.bits(keys) for model in models), np.zeros(len(keys), bool)


def _lookup_in_top_ngrams(
    places: SortedHashMap, bits: np.ndarray, keys: np.ndarray
) -> tuple[Iterable[np.ndarray], np.ndarray]:
    indices = places.get(keys)
    return (language_bits[indices].astype(float) for language_bits in bits), indices < 0


def _score_text(
    spark: SparkSession, lookup_fn: NgramLookup, num_languages: int
) -> Column:
    """Score ``text`` using the n-grams ``lookup_fn`` finds, returning every occurrence of a miss in ``unlisted``."""
    configure_python_tasks(spark)
    broadcast_lookup = spark.sparkContext.broadcast(lookup_fn)

    @arrow_udf("length long, bits array<double>, unlisted array<long>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_cleanup(batches):
            yield _compute_cross_entropies(
                texts.to_pylist(), broadcast_lookup.value, num_languages
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on the result.
    return score_batches.asNondeterministic()(text_or_empty("text"))


def _compute_cross_entropies(
    texts: Sequence[str], lookup_fn: NgramLookup, num_languages: int
) -> pa.Array:
    """Compute each text's per-language cross-entropy, looking up each distinct n-gram once per chunk."""
    total_bits = np.zeros((len(texts), num_languages))
    lengths, miss_counts = np.zeros((2, len(texts)), np.int64)
    missed_keys = [np.empty(0, np.uint64)]
    for keys, offsets, text_indices in iter_ngram_chunks(
        texts if num_languages else []
    ):
        encoded = pc.dictionary_encode(keys)
        codes = encoded.indices.to_numpy().astype(np.int64)
        bits_by_language, is_miss = lookup_fn(encoded.dictionary.to_numpy())
        np.add.at(lengths, text_indices, np.diff(offsets))
        for language_index, language_bits in enumerate(bits_by_language):
            np.add.at(
                total_bits[:, language_index],
                text_indices,
                np.add.reduceat(language_bits[codes], offsets[:-1]),
            )
        if is_miss.any():
            miss_mask = is_miss[codes]
            missed_keys.append(keys[miss_mask])
            np.add.at(
                miss_counts,
                text_indices,
                np.add.reduceat(miss_mask, offsets[:-1], dtype=np.int64),
            )
    columns = {
        "length": pa.array(lengths),
        "bits": matrix_to_list_array(total_bits / np.maximum(lengths, 1)[:, None]),
        "unlisted": to_list_array(
            np.concatenate(missed_keys).view(np.int64), sizes_to_offsets(miss_counts)
        ),
    }
    return pa.StructArray.from_arrays(
        list(columns.values()), list(columns), mask=pa.array(lengths == 0)
    )

"""DataFrame implementation of the ``kneser_ney`` models, for n-gram tables too large for a task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from riskloom.functions.constants import constant
from riskloom.llm.kneser_ney import DEFAULT_DISCOUNT, ORDER, SYMBOL_BITS
from riskloom.storage import checkpoint_as_parquet


class KneserNeyTables:
    """N-gram counts and context totals for each language and n-gram order.

    N-grams that share a context or suffix differ in only one symbol. This limits join skew: no join key has
    more rows than the alphabet has symbols, however frequent it is in the corpus.
    """

    def __init__(self, counts_df: DataFrame, languages: Sequence[str]):
        self._languages = list(languages)
        self._counts = {ORDER: counts_df}
        for order in range(ORDER - 1, 0, -1):
            suffix_groups = self._counts[order + 1].groupBy(
                "lang", _ngram_suffix(order).alias("ngram")
            )
            self._counts[order] = checkpoint_as_parquet(suffix_groups.count())
        self._contexts = {
            order: checkpoint_as_parquet(_contexts(df))
            for order, df in self._counts.items()
        }

    def with_bits(self, ngrams_df: DataFrame) -> DataFrame:
        """Add a ``bits`` array of per-language surprisals, sorted by language. ``ngram`` must be unique per row."""
        queries_df = checkpoint_as_parquet(ngrams_df).withColumn(
            "lang", explode(constant(self._languages, "array<string>"))
        )
        bits_by_language = collect_list(
            struct("lang", (-log2("probability")).cast("float").alias("bits"))
        )
        probabilities_df = self._with_probability(queries_df, ORDER)
        return probabilities_df.groupBy(*ngrams_df.columns).agg(
            sort_array(bits_by_language)["bits"].alias("bits")
        )

    def _with_probability(self, queries_df: DataFrame, order: int) -> DataFrame:
        if not order:
            return queries_df.withColumn("probability", lit(2.0**-SYMBOL_BITS))
        suffixes_df = checkpoint_as_parquet(
            queries_df.select(
                "lang", _ngram_suffix(order - 1).alias("ngram")
            ).distinct()
        )
        lower_order_df = self._with_probability(suffixes_df, order - 1).toDF(
            "lang", "suffix", "lower"
        )
        interpolated_prob = expr(
            "(zeroifnull(count - discount) + discount * kinds * lower) / total"
        )
        return (
            queries_df.select(
                "*", _ngram_context(), _ngram_suffix(order - 1).alias("suffix")
            )
            .join(self._counts[order], ["lang", "ngram"], "left")
            .join(self._contexts[order], ["lang", "context"], "left")
            .join(lower_order_df, ["lang", "suffix"])
            .select(
                *queries_df.columns,
                coalesce(interpolated_prob, "lower").alias("probability"),
            )
        )


def _ngram_suffix(length: int) -> Column:
    return col("ngram").bitwiseAND((1 << SYMBOL_BITS * length) - 1)


def _ngram_context() -> Column:
    return shiftrightunsigned("ngram", SYMBOL_BITS).alias("context")


def _contexts(counts_df: DataFrame) -> DataFrame:
    """Return each context's ``total`` count, number of distinct next symbols (``kinds``) and language ``discount``."""
    n1, n2 = (count_if(col("count") == frequency) for frequency in (1, 2))
    discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(DEFAULT_DISCOUNT)
    discounts_df = counts_df.groupBy("lang").agg(discount.alias("discount"))
    totals_df = counts_df.groupBy("lang", _ngram_context()).agg(
        F.sum("count").alias("total"), count("*").alias("kinds")
    )
    return totals_df.join(broadcast(discounts_df), "lang")

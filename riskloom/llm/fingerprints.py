"""Bottom-k MinHash sketches of word shingles (Broder, 1997), implemented as Spark expressions.

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. A sketch with fewer than
``k`` hashes covers every shingle, so estimates from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.expressions import let, text_or_empty
from riskloom.llm.rows import unwrap_rows

HASH_BITS = 48
HASH_RANGE = 1 << HASH_BITS
HEX_DIGITS = HASH_BITS // 4


@dataclass(frozen=True)
class BottomKSketcher:
    """Build, merge and compare sketches of ``k`` hashes over shingles of ``width`` words.

    Text is lowercased and split on whitespace. A text with fewer than ``width`` words has one shingle.
    Null or blank text yields an empty sketch, which is similar only to another empty sketch. All methods except
    ``merge_groups`` return row-level expressions, so duplicate rows and other columns are unaffected.
    """

    k: int = 128
    width: int = 5

    def __post_init__(self):
        if self.k < 2 or self.width < 1:
            raise ValueError(
                "a sketch needs at least two hashes and shingles of at least one word"
            )

    def sketch(self, text: str | Column) -> Column:
        def sketch_words(words: Column) -> Column:
            starts = sequence(lit(1), greatest(size(words) - self.width + 1, lit(1)))
            shingle_hashes = transform(
                starts,
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(words, start, self.width)), 64 - HASH_BITS
                ),
            )
            return when(size(words) > 0, self._smallest(shingle_hashes)).otherwise(
                array()
            )

        return let(
            array_remove(split(lower(text_or_empty(text)), r"(?U)\s+"), ""),
            sketch_words,
        )

    def merge(self, *sketches: Column) -> Column:
        """Return the sketch of the union. Chunks overlapping by ``width - 1`` words merge into the full text's sketch."""
        return self._smallest(flatten(array_compact(array(*sketches))))

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Return one merged ``sketch`` per group. Each task emits at most ``k`` hashes per group, whatever its size."""
        hashes_df = df.select(
            struct(*group_cols).alias("row"), explode_outer(sketch_col).alias("hash")
        ).distinct()
        hash_rank = row_number().over(
            Window.partitionBy("row").orderBy(asc_nulls_last("hash"))
        )
        bottom_k_df = hashes_df.withColumn("place", hash_rank).filter(
            col("place") <= self.k
        )
        merged_df = bottom_k_df.groupBy("row").agg(collect_list("hash").alias("hashes"))
        return unwrap_rows(merged_df, sketch=sort_array("hashes"))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of the two shingle sets."""
        return self._shared_share(left, right, lambda a, b: size(array_union(a, b)))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles that occur in ``reference``, or 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that no ``query`` hash falls in the range its sketch covers.
        """
        return when(size(query) == 0, 1.0).otherwise(
            self._shared_share(query, reference, lambda a, _: size(a))
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the distinct shingle count, based on the k-th smallest hash."""
        estimate = (self.k - 1) * float(HASH_RANGE) / (self._horizon(sketch) + 1)
        return when(size(sketch) < self.k, size(sketch)).when(
            sketch.isNotNull(), estimate
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash of its text."""
        return coalesce(get(sketch, self.k - 1), lit(HASH_RANGE))

    def _shared_share(
        self,
        left: Column,
        right: Column,
        denominator_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Divide the intersection size by the result of ``denominator_fn``.

        Only hashes up to the lower of the two thresholds are used, which gives a uniform sample of both sets.
        """
        threshold = least(self._horizon(left), self._horizon(right))
        samples = transform(
            array(left, right),
            lambda sketch: F.filter(sketch, lambda value: value <= threshold),
        )
        ratio = let(
            samples,
            lambda s: try_divide(
                size(array_intersect(s[0], s[1])), denominator_fn(s[0], s[1])
            ),
        )
        return when(left == right, 1.0).otherwise(ratio)


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a string of 12 lowercase hex digits per hash."""
    return lower(
        array_join(
            transform(sketch, lambda value: lpad(F.hex(value), HEX_DIGITS, "0")), ""
        )
    )


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, 10).cast("long"))

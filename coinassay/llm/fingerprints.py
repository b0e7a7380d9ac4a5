"""Document fingerprints: bottom-k sketches of word shingles, using only Spark expressions.

A sketch is the sorted array of the k smallest hashes of a text's distinct shingles (Broder, "On the
Resemblance and Containment of Documents", 1997). It is a uniform sample drawn consistently across texts, so two
sketches estimate the overlap of their texts with a standard error of at most 1/(2*sqrt(k)). Texts with fewer
than k shingles are compared exactly.

Everything except ``merge_by`` is a row-level column expression, independent of the other rows in the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    shiftleft,
    sort_array,
    split,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from coinassay.llm.expressions import let
from coinassay.operators.ranking import get_top_n_per_group


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds bottom-k sketches. Only sketches built with the same settings can be compared or merged."""

    size: int = 128
    shingle_words: int = 5

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.size)

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text. Words are split on whitespace and are case-sensitive.

        A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            first_words = F.slice(
                words, 1, greatest(F.size(words) - self.shingle_words + 1, lit(1))
            )
            offsets = range(1, self.shingle_words)
            return transform(
                first_words,
                lambda word, i: xxhash64(word, *[get(words, i + n) for n in offsets]),
            )

        return self._smallest(
            let(array_remove(split(coalesce(text, lit("")), r"\s+"), ""), hash_shingles)
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingles.

        For chunks of a text that overlap by ``shingle_words - 1`` words, this equals the sketch of the full text.
        """
        return self._smallest(concat(*sketches))

    def merge_by(
        self, df: DataFrame, key_col: str, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches by key, including null. No task receives more than ``size`` hashes per key from another."""
        hashes = df.select(
            col(key_col).alias("key"), explode_outer(sketch_col).alias("hash")
        ).distinct()
        bottom_k = get_top_n_per_group(
            hashes, self.size, [asc_nulls_last("hash")], ["key"]
        )
        return (
            bottom_k.groupBy("key")
            .agg(sort_array(collect_list("hash")))
            .toDF(key_col, sketch_col)
        )

    def _comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` up to the k-th hash of ``other``, or all of them if ``other`` is not full."""
        kth_hash = get(other, self.size - 1)
        return let(
            kth_hash,
            lambda cutoff: F.size(
                F.filter(sketch, lambda value: cutoff.isNull() | (value <= cutoff))
            ),
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Returns 1 for equal sketches, including two empty ones."""
        intersection_size = F.size(array_intersect(left, right))
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return when(left == right, 1.0).otherwise(
            try_divide(intersection_size, union_size)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of the shingles of ``part`` that also occur in ``whole``.

        Returns 1 if ``part`` is empty, and null if it is so much smaller that none of its hashes are comparable.
        """
        fraction = try_divide(
            F.size(array_intersect(part, whole)), self._comparable(part, whole)
        )
        return when(F.size(part) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash range that a full sketch covers."""
        range_fraction = get(sketch, self.size - 1) / 2.0**64 + 0.5
        return coalesce(try_divide(lit(self.size - 1), range_fraction), F.size(sketch))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def sketch_from_hex(fingerprint: Column) -> Column:
    """Decode a sketch encoded by ``sketch_to_hex``."""

    def parse_hash(digits: Column) -> Column:
        high, low = (
            conv(substring(digits, start, 8), 16, 10).cast("bigint") for start in (1, 9)
        )
        return shiftleft(high, 32).bitwiseOR(low)

    return transform(regexp_extract_all(fingerprint, lit(".{16}"), 0), parse_hash)

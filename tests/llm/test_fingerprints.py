from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from coinassay.llm.fingerprints import BottomKSketcher, sketch_from_hex, sketch_to_hex
from tests.llm.texts import (
    make_corpus,
    make_edge_case_corpus,
    uses_python_udf,
    tokenize_words,
)
from tests.support import make_df, records, to_sorted_tuples

SKETCHES = BottomKSketcher(size=256)


def make_shingle_text(start: int, num_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + num_shingles + 4))


def estimate_overlaps(spark, pairs):
    pairs_df = make_df(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    sketches_df = pairs_df.select(
        "n", *[SKETCHES.sketch(col(name)).alias(name) for name in ("one", "other")]
    )
    left, right = col("one"), col("other")
    metrics = (
        SKETCHES.resemblance(left, right),
        SKETCHES.containment(left, right),
        SKETCHES.distinct_shingles(left),
    )
    metrics_df = sketches_df.select("n", *metrics).toDF(
        "n", "resemblance", "containment", "distinct"
    )
    assert not uses_python_udf(metrics_df)
    return [row[1:] for row in sorted(to_sorted_tuples(metrics_df))]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (make_shingle_text(0, 40), make_shingle_text(10, 70)),
        ("a b", " a\nb "),
        ("a b", "ab"),
    ]
    pairs += [(None, ""), ("", "a"), ("a " * 99, "")]
    assert estimate_overlaps(spark, pairs) == [
        (3 / 8, 3 / 4, 40),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_within_three_standard_errors_for_long_texts(spark):
    offsets = [0, 2000, 10_000, 18_000, 20_000]
    actual = estimate_overlaps(
        spark,
        [
            (make_shingle_text(offset, 20_000), make_shingle_text(0, 20_000))
            for offset in offsets
        ],
    )
    for offset, (resemblance, containment, distinct) in zip(offsets, actual):
        assert resemblance == pytest.approx(
            (20_000 - offset) / (20_000 + offset), abs=3 / 32
        )
        assert containment == pytest.approx(1 - offset / 20_000, abs=3 / 32)
        assert distinct == pytest.approx(20_000, rel=3 / 16)


def test_subset_containment_is_one_or_null_when_too_small_to_estimate(spark):
    actual = estimate_overlaps(
        spark,
        [
            (make_shingle_text(7000, 3000), make_shingle_text(0, 30_000)),
            (make_shingle_text(0, 1), make_shingle_text(0, 30_000)),
        ],
    )
    assert [containment for _, containment, _ in actual] == [1, None]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    rows = [
        ("whole", make_shingle_text(0, 3000)),
        ("none", None),
        *[(None, make_shingle_text(n, 100)) for n in range(0, 3000, 100)] * 2,
    ]
    sketches_df = make_df(spark, "hash string, text string", rows).withColumn(
        "sketch", SKETCHES.sketch(col("text"))
    )
    merged = dict(to_sorted_tuples(SKETCHES.merge_by(sketches_df, "hash")))
    half_sketches = [
        SKETCHES.sketch(lit(make_shingle_text(start, 1500))) for start in (0, 1500)
    ]
    assert (
        merged[None]
        == merged["whole"]
        == spark.range(1).select(SKETCHES.merge(*half_sketches)).first()[0]
    )
    assert len(merged["whole"]) == 256 and merged["none"] == []


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches_df = make_edge_case_corpus(spark).select(
        "text", SKETCHES.sketch(col("text")).alias("sketch")
    )
    for row in records(
        sketches_df.withColumn("again", sketch_from_hex(sketch_to_hex(col("sketch"))))
    ):
        assert row["again"] == row["sketch"] == sorted(set(row["sketch"]))
        assert bool(row["sketch"]) == bool(tokenize_words(row["text"]))
    assert (
        to_sorted_tuples(make_corpus(spark, []).select(SKETCHES.sketch(col("text"))))
        == []
    )

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from coinassay.llm.mixing import choose_exponent, mix_sources
from tests.llm.texts import make_corpus, make_edge_case_corpus, tokenize_words
from tests.support import make_df, records, to_sorted_tuples

ROWS = [
    (n, source, 5 + n % 7)
    for n, source in enumerate(["big"] * 800 + [""] * 150 + [None] * 50)
]
TOKENS_BY_SOURCE = {
    source: sum(size for _, row_source, size in ROWS if row_source == source)
    for source in ("big", "", None)
}


def weights(sizes, exponent):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def normalized_entropy(probabilities):
    return -sum(p * math.log(p) for p in probabilities) / math.log(len(probabilities))


def run_mix_sources(spark, rows=ROWS, **kwargs):
    return mix_sources(
        make_df(spark, "doc_id bigint, source string, size int", rows),
        tokens=col("size"),
        **kwargs,
    )


def test_exponent_reaches_target_entropy_subject_to_epoch_limit():
    sizes = {9000: 1, 450: 2, 100: 1}
    assert normalized_entropy(
        weights([9000, 450, 450, 100], choose_exponent(sizes, 10_000, 0.8, 100))
    ) == pytest.approx(0.8)
    assert weights([9000, 450, 450, 100], choose_exponent(sizes, 10_000, 0.8, 3))[
        -1
    ] * 10_000 == pytest.approx(300)
    assert (
        choose_exponent(sizes, 10_000, 0.1, 3) == choose_exponent({7: 1}, 7, 1, 1) == 1
    )
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(sizes, 50_000, 0.8, 3)


def test_sources_fill_quotas_by_epoch_and_are_evenly_interleaved(spark, at_any_size):
    samples = records(run_mix_sources(spark, budget=7000, target_entropy=0.9))
    source_weights = {sample["source"]: sample["weight"] for sample in samples}
    assert sum(source_weights.values()) == pytest.approx(1) and normalized_entropy(
        source_weights.values()
    ) == pytest.approx(0.9)
    assert len({(sample["doc_id"], sample["epoch"]) for sample in samples}) == len(
        samples
    )
    for source, tokens in TOKENS_BY_SOURCE.items():
        source_samples, quota = [
            sample for sample in samples if sample["source"] == source
        ], source_weights[source] * 7000
        assert (
            quota - 12 < sum(sample["n_tokens"] for sample in source_samples) <= quota
        )
        assert sum(
            sample["n_tokens"] for sample in source_samples if sample["position"] < 0.25
        ) == pytest.approx(quota / 4, abs=12)
        doc_counts = Counter(sample["doc_id"] for sample in source_samples)
        assert {doc_counts[n] for n, row_source, _ in ROWS if row_source == source} == {
            quota // tokens,
            quota // tokens + 1,
        }


def test_mixture_depends_on_seed_but_not_row_order(spark):
    baseline = to_sorted_tuples(run_mix_sources(spark))
    assert (
        baseline
        == to_sorted_tuples(run_mix_sources(spark, ROWS[::-1]))
        != to_sorted_tuples(run_mix_sources(spark, seed=1))
    )


def test_edge_case_rows_with_tokens_are_sampled_once_with_columns_preserved(spark):
    samples = records(mix_sources(make_edge_case_corpus(spark)))
    expected = [
        (row["doc_id"], len(tokenize_words(row["text"])))
        for row in records(make_edge_case_corpus(spark))
    ]
    assert Counter(
        (sample["doc_id"], sample["n_tokens"]) for sample in samples
    ) == Counter(row for row in expected if row[1])
    assert {
        (sample["epoch"], sample["block"], sample["a.b"]) for sample in samples
    } == {(0, "own block", "own a.b")}


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert (
        mix_sources(make_corpus(spark, [])).isEmpty()
        and run_mix_sources(spark, budget=0).isEmpty()
    )

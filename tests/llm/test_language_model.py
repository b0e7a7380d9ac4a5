from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinassay.llm import count_filter, language_model
from coinassay.llm.count_filter import build_filter
from coinassay.llm.language_model import (
    language_model_scores,
    score_documents,
    train_language_model,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import records, sample_data_dir, to_sorted_tuples


def quantize_count(count):
    lower_bound = 2 ** (count.bit_length() - 1)
    return math.sqrt(lower_bound * (2 * lower_bound - 1)) if count > 0 else 0


def extract_token_contexts(text, order):
    """Return each token with its contexts, shortest first. ``None`` marks the start and end of the text."""
    tokens = [None] * order + tokenize_words(text) + [None]
    return [
        (tokens[pos], [tuple(tokens[pos - n : pos]) for n in range(1, order)])
        for pos in range(order, len(tokens))
    ]


def build_reference_scorer(train_texts, order):
    unigrams = Counter()
    next_token_counts = defaultdict(Counter)
    for token, contexts in (
        pair for text in train_texts for pair in extract_token_contexts(text, order)
    ):
        unigrams[token] += 1
        for context in contexts:
            next_token_counts[context][token] += 1
    context_totals = {
        context: (
            quantize_count(counts.total() - len(counts)),
            quantize_count(len(counts)),
        )
        for context, counts in next_token_counts.items()
    }
    smoothed_total = unigrams.total() + len(unigrams) + 1

    def score(text):
        terms = []
        for token, contexts in extract_token_contexts(text, order):
            prob = unigram_prob = (unigrams[token] + 1) / smoothed_total
            for context in contexts:
                discounted_total, num_successors = context_totals.get(context, (0, 1))
                prob = (
                    quantize_count(next_token_counts[context][token] - 1)
                    + num_successors * prob
                ) / (discounted_total + num_successors)
            terms.append(
                (1, token in unigrams, math.log10(unigram_prob), math.log10(prob))
            )
        return tuple(map(sum, zip(*terms)))

    return score


def test_count_filter_never_undercounts_and_has_low_false_positive_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(count_filter, "SLAB_CELLS", 2**10)
    entries = spark.range(30_000).selectExpr(
        "xxhash64(id) AS context", "id % 9 - 2 AS word", "1 + id % 50 AS count"
    )
    ngram_filter = build_filter(entries, max_shard_bytes=2**17)
    contexts, words, counts = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    assert ngram_filter.shape.shards == 3
    for shard_id in range(3):
        shard, in_shard = (
            ngram_filter.load(shard_id),
            ngram_filter.shape.shard_of(contexts) == shard_id,
        )
        overcount = ngram_filter.shape.counts(
            shard, contexts[in_shard], words[in_shard]
        ) - [quantize_count(int(n)) for n in counts[in_shard]]
        assert (
            shard.nbytes <= 2**17
            and overcount.min() == 0
            and np.mean(overcount > 0) < 0.01
        )
        assert (
            np.mean(
                ngram_filter.shape.counts(
                    shard, contexts[in_shard], words[in_shard] + 100
                )
                > 0
            )
            < 0.01
        )


@pytest.mark.parametrize(
    "order, settings",
    [
        (2, {}),
        (3, {"max_common": 20, "bits_per_insertion": 5000, "max_shard_bytes": 2**20}),
    ],
    ids=["all at hand", "sharded, with rare words joined"],
)
def test_scores_match_brute_force(spark, monkeypatch, order, settings):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 500)
    train_texts = [generate_text(n % 60, 50) for n in range(80)] + EDGE_CASE_TEXTS[:6]
    model = train_language_model(
        with_conflicting_columns(make_corpus(spark, train_texts)), order, **settings
    )
    assert (model.ngrams.shape.shards > 1) == bool(settings)

    docs = make_edge_case_corpus(spark).union(
        with_conflicting_columns(
            make_corpus(spark, [train_texts[0].upper(), "ka unheard ka"])
        )
    )
    score = build_reference_scorer(train_texts, order)
    expected = [
        (doc_id, *score(text))
        for doc_id, text in set(to_sorted_tuples(docs.select("doc_id", "text")))
    ]
    actual = to_sorted_tuples(score_documents(docs, model))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: (str(row[0]), row[1]))
            for rows in (actual, expected)
        )
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_untrained_model_has_no_known_tokens_and_zero_scores(spark):
    model = train_language_model(make_corpus(spark, []))
    assert to_sorted_tuples(score_documents(make_corpus(spark, ["ka lo"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(make_corpus(spark, []), model).isEmpty()


def test_ngram_model_outperforms_unigram_baseline_on_held_out_sample_data(spark):
    held_out = records(
        language_model_scores(spark, sample_data_dir("sf0.01")).filter("held_out")
    )
    assert np.mean([row["base_score"] < row["score"] < 0 for row in held_out]) > 0.8

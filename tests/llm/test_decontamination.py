from __future__ import annotations

import random

import pytest

from coinassay.llm import positional_index
from coinassay.llm.decontamination import (
    ContaminationRule,
    compute_contamination,
    drop_contaminated,
)
from coinassay.llm.positional_index import build_index, search
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import make_df, to_sorted_tuples

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"
ITEM_TEXT = " ".join(f"q{n}" for n in range(20))


def find_phrase_positions(phrase, words, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for pos in range(start, min(len(words), start + len(phrase) + slop)):
            remaining = remaining[words[pos] == remaining[0] :]
            if not remaining:
                yield from range(start, pos + 1)
                break


def brute_force_contamination(text, items, rule):
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text, WORD_PATTERN))
        for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - rule.window + 1, bool(item_words))):
            if positions := set(
                find_phrase_positions(
                    item_words[start : start + rule.window], words, rule.slop
                )
            ):
                matched_positions |= positions
                matched_item_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions)
        and 100 * len(matched_positions) >= rule.min_percent * len(words),
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(4, 0, 20), ContaminationRule(5, 2, 30)],
    ids=["phrase", "proximity"],
)
def test_contamination_matches_brute_force_across_shards_and_query_blocks(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(positional_index, "QUERY_BLOCK_BYTES", 100)
    rng = random.Random(1)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    texts = [make_random_text(n % 60) for n in range(150)] + EDGE_CASE_TEXTS[:7]
    items = [(n, make_random_text(3 + n)) for n in range(9)] + [
        (1, make_random_text(6)),
        (None, make_random_text(6)),
        (20, None),
        (21, "?!"),
    ]
    index = build_index(make_corpus(spark, texts), shard_bytes=1000)
    actual = compute_contamination(
        index, with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items * 2)), rule
    )
    expected = [
        (n, *brute_force_contamination(text, items, rule))
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(to_sorted_tuples(actual)) == expected
        and 20 < sum(row[-1] for row in expected) < 140
    )


def test_search_locates_passages_without_crossing_document_boundaries(spark):
    words = ITEM_TEXT.split()
    texts = [
        " ".join(words[:10]),
        " ".join(words[10:]),
        f"{LONG_TEXT} {ITEM_TEXT}",
        ITEM_TEXT.replace("q10", "x q10"),
    ]
    index = build_index(make_corpus(spark, texts).coalesce(1))
    items = make_df(spark, "item_id string, text string", [("i", ITEM_TEXT)])
    exact_matches, proximity_matches = (
        to_sorted_tuples(search(index, items, slop=slop).drop("shard", "slot"))
        for slop in (0, 1)
    )
    assert exact_matches == [(2, "i", 120_000, 120_020)] and proximity_matches == [
        *exact_matches,
        (3, "i", 0, 21),
    ]


def test_drops_rows_at_five_percent_threshold_and_keeps_edge_case_rows(
    spark, at_any_size
):
    clean_df = make_edge_case_corpus(spark).union(
        with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, [(60, ITEM_TEXT + " x" * 381)])
        )
    )
    contaminated_df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(60, ITEM_TEXT + " x" * 380), *[(None, ITEM_TEXT)] * 5],
        )
    )
    assert to_sorted_tuples(
        drop_contaminated(
            clean_df.union(contaminated_df),
            make_df(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT)]),
        )
    ) == to_sorted_tuples(clean_df)


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    assert compute_contamination(
        build_index(make_corpus(spark, [])),
        make_df(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT)]),
    ).isEmpty()
    actual = compute_contamination(
        build_index(make_corpus(spark, [ITEM_TEXT, None])),
        make_df(spark, ITEMS_SCHEMA, []),
    )
    assert to_sorted_tuples(actual) == [(0, 20, 0, [], False), (1, 0, 0, [], False)]

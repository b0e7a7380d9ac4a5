"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col, size

from coinassay.llm.identifiers import redact, find_format_spans
from coinassay.llm.personal_data import (
    BootstrapConfig,
    learn_patterns,
    redact_personal_data,
    with_personal_data,
)
from coinassay.operators import skew
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import records, to_sorted_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# "write to" precedes email addresses and three handles. "ping" precedes the same handles, so it is learned and detects a fourth.
TRAINING_TEXTS = [
    *[
        f"a{letter} write to {letter}@example.com b{letter}"
        for letter in "abcdefghijklmnopqrst"
    ],
    *[f"c{letter} Write to {letter}_user77 d{letter}" for letter in "abc"],
    *[f"e{letter} ping '{letter}_user77' f{letter}" for letter in "abc"],
    "😀 ping z_user77.",
    *[f"g{letter} the {letter}@example.org h{letter}" for letter in "abcdef"],
    "the model-2024 and " + "the end " * 300,
    *["order 1234567 and 10.0.0.1, order 7654321 or order 10.0.0.2"] * 9,
]


def test_format_spans_match_reference_regexes_on_adversarial_text(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "_",
        "😀",
        "1",
        "25",
        "256",
        "0007",
        "x.y",
        "1.2.",
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([12, 40, 900]))) for _ in range(400)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
        "+1 (555) 010-0000",
        *EDGE_CASE_TEXTS[:6],
    ]
    spans_by_doc = dict(
        to_sorted_tuples(
            make_corpus(spark, texts).select("doc_id", find_format_spans(col("text")))
        )
    )
    assert {span["kind"] for spans in spans_by_doc.values() for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )
    for n, text in enumerate(texts):
        assert [tuple(span.values()) for span in spans_by_doc[n]] == [
            (*match.span(), kind, match[0])
            for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]


def test_long_repetitions_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 150_000,
        "é a@b.c " * 20_000,
    ]
    spans = find_format_spans(col("text"))
    results = sorted(
        to_sorted_tuples(
            make_corpus(spark, texts).select(
                "doc_id", size(spans), redact(col("text"), spans)
            )
        )
    )
    assert [count for _, count, _ in results] == [0, 0, 0, 1, 20_000]
    assert [text for *_, text in results] == [
        *texts[:3],
        "<email>.",
        "é <email> " * 20_000,
    ]


def test_bootstrapped_patterns_discover_new_identifier_formats(spark, at_any_size):
    annotated_df = with_personal_data(
        with_conflicting_columns(make_corpus(spark, TRAINING_TEXTS))
    )
    assert not uses_python_udf(annotated_df)
    spans_by_text = {
        row["text"]: [tuple(span.values()) for span in row["discovered"]]
        for row in records(annotated_df)
    }
    assert spans_by_text == {
        text: [
            (*match.span(), "email", match[0])
            for match in re.finditer(r"\w_user77", text)
        ]
        for text in TRAINING_TEXTS
    }


def test_document_with_many_discovered_spans_is_not_broadcast(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    annotated_df = with_personal_data(
        make_corpus(spark, ["write to a_user77 , " * 500, *TRAINING_TEXTS])
    )
    annotated_df.explain(extended=True)
    assert "strategy=broadcast" not in capsys.readouterr().out
    assert to_sorted_tuples(
        annotated_df.filter("doc_id = 0").select(size("discovered"))
    ) == [(500,)]


def test_single_round_learns_only_seed_patterns_and_excludes_common_words(spark):
    patterns = to_sorted_tuples(
        learn_patterns(make_corpus(spark, TRAINING_TEXTS), BootstrapConfig(rounds=1))
    )
    assert patterns == [
        ("before to", round(20 / 24, 9), "email"),
        ("before write to", round(20 / 24, 9), "email"),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    raw_text = "😀 10.0.0.1@example.com, +1 555 010 0000;4111-1111-1111-1111"
    redacted_text = "😀 <ip>, <phone>;<card>"
    input_df, expected_df = (
        make_edge_case_corpus(spark).union(
            with_conflicting_columns(make_corpus(spark, [text]))
        )
        for text in (raw_text, redacted_text)
    )
    assert to_sorted_tuples(redact_personal_data(input_df)) == to_sorted_tuples(
        expected_df
    )


def test_empty_corpus_has_no_personal_data(spark):
    assert with_personal_data(make_corpus(spark, [])).isEmpty()

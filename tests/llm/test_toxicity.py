from __future__ import annotations

import zlib

import pyarrow as pa
import pytest

from coinassay.llm.corpus import sample_training_documents
from coinassay.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    predict_toxicity,
    toxicity_scores,
)
from coinassay.operators import skew
from tests.llm.texts import (
    LONG_TEXT,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, records, sample_data_dir, to_sorted_tuples

# Synthetic insults used only for testing.
INSULTS = ("grobnak", "vexwug", "dorfling")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(10_000 + 3 * seed + n, 25)} {INSULTS[(seed + n) % 3]}"
        for n in range(3)
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = make_corpus(
        spark,
        [
            None,
            *(
                make_toxic_text(n) if n % 5 == 0 else generate_text(n, 40 + n)
                for n in range(1, 200)
            ),
        ],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(1, 200)] + [
        (0, 0),
        (5, 0),
        (7, None),
        (None, 1),
        (999, 1),
    ]
    return with_conflicting_columns(docs), with_conflicting_columns(
        make_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def predict_toxic(model, texts):
    return [score >= THRESHOLD for score in model.scores(pa.array(texts)).to_pylist()]


def test_classifies_unseen_texts_case_insensitively(model):
    assert all(
        predict_toxic(
            model,
            [make_toxic_text(n) for n in range(300, 330)]
            + [make_toxic_text(331).upper()],
        )
    )
    assert not any(
        predict_toxic(model, [generate_text(n, 80) for n in range(300, 330)])
    )


def test_detects_toxic_passage_at_either_end_of_long_text(model):
    assert predict_toxic(
        model,
        [
            LONG_TEXT,
            f"{LONG_TEXT} {make_toxic_text(1)}",
            f"{make_toxic_text(1)} {LONG_TEXT}",
        ],
    ) == [False, True, True]


def test_ignores_insult_as_substring_of_another_word(model):
    assert predict_toxic(
        model,
        [
            " ".join(
                f"{generate_text(n, 25)} sub{insult}"
                for n, insult in enumerate(INSULTS)
            )
        ],
    ) == [False]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [make_toxic_text(1), "", make_toxic_text(2), generate_text(3, 9)]
    assert model.scores(pa.array(texts)).to_pylist() == [
        model.scores(pa.array([text]))[0].as_py() for text in texts
    ]


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    training, model, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert fit_toxicity(*training) == model


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs = make_edge_case_corpus(spark)
    assert to_sorted_tuples(
        drop_toxic(
            docs.union(
                with_conflicting_columns(make_corpus(spark, [make_toxic_text(1)]))
            ),
            model,
        )
    ) == to_sorted_tuples(docs)
    assert drop_toxic(docs.limit(0), model).isEmpty()


def test_empty_training_set_yields_zero_toxicity(spark):
    untrained_model = fit_toxicity(
        make_corpus(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert to_sorted_tuples(
        make_corpus(spark, [make_toxic_text(1), None]).select(
            predict_toxicity(untrained_model)
        )
    ) == [(0.0,), (0.0,)]


def test_training_sample_is_bounded_and_class_balanced(spark):
    labels_df = make_df(
        spark, "doc_id bigint, label boolean", [(n, n < 50) for n in range(1000)]
    )
    sample = records(
        sample_training_documents(
            make_corpus(spark, ["x"] * 1000), labels_df, {True: 50, False: 950}, 60
        )
    )
    assert len(sample) == 60 and 20 <= sum(row["label"] for row in sample) <= 40


def test_held_out_f1_score_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.1")
    rows = records(
        toxicity_scores(spark, data_dir).join(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    held_out_pairs = [
        (row["predicted"], row["toxic"]) for row in rows if row["held_out"]
    ]
    assert 2 * held_out_pairs.count((1, 1)) / sum(map(sum, held_out_pairs)) > 0.9

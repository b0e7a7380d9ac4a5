from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coinassay.llm.language import (
    FtrlOptimizer,
    fit_language_identifier,
    fit_temperature,
    language_predictions,
    count_ngrams,
    with_language,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, records, sample_data_dir

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ka", "lo", "ström", "ük", "mik", "al"),
    "cc": ("жа", "ло", "ми", "ka"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, LANGUAGES[lang]), lang)
        for n, lang in enumerate(["aa"] * 100 + ["bb"] * 20 + ["cc"] * 3)
    ]
    rows += [
        (200, None, "aa"),
        (201, "123", "bb"),
        (202, generate_text(1, 9), None),
        (None, generate_text(2, 9), "dd"),
        rows[0],
    ]
    return fit_language_identifier(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        max_documents=60,
    )


def test_ngrams_are_counted_within_each_text():
    ngrams, counts = count_ngrams(pa.array(["Ab, 12 ÄB ab", "", "b"]))
    for row, text in enumerate([" ab äb ab ", " ", " b "]):
        expected = Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(counts[ngrams.rows == row]) == sorted(expected.values())


def test_predicts_language_of_unseen_documents_from_full_text(spark, model):
    texts = [generate_text(500, 20, syllables) for syllables in LANGUAGES.values()] + [
        f"{generate_text(1, 50)} {generate_text(2, 9000, LANGUAGES['cc'])}"
    ]
    rows = records(with_language(make_corpus(spark, texts), model).orderBy("doc_id"))
    assert [row["lang_pred"] for row in rows] == ["aa", "bb", "cc", "cc"]


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(1)
    examples = [
        (np.array([n % 2, rng.integers(2, 200)]), np.array([1, 0.1]), n % 2)
        for n in range(400)
    ]
    sparse_weights, dense_weights = (
        FtrlOptimizer(l1=l1).fit(examples, 200, 2) for l1 in (0.1, 0)
    )
    assert (
        sparse_weights[0, 0] > 0 > sparse_weights[0, 1]
        and not sparse_weights[2:].any()
        and dense_weights[2:].any()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = records(with_language(make_edge_case_corpus(spark), model))
    assert len(rows) == make_edge_case_corpus(spark).count()
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (
            row["lang_pred"] in LANGUAGES
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )
        assert 0 <= row["score"] <= 1 and row["label"] == "own label"
    assert with_language(make_corpus(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    (row,) = records(
        with_language(
            make_corpus(spark, ["kalo"]),
            fit_language_identifier(make_corpus(spark, [])),
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_predictions_are_accurate_and_calibrated_on_held_out_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = records(
        language_predictions(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy = np.mean([row["lang"] == row["lang_pred"] for row in held_out])
    assert accuracy > 0.98 and np.mean(
        [row["score"] for row in held_out]
    ) == pytest.approx(accuracy, abs=0.02)

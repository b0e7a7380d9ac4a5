from __future__ import annotations

import numpy as np
import pyarrow as pa

from coinassay.llm.additive_model import BoostingTrainer
from coinassay.llm.quality import (
    fit_quality,
    predict_quality,
    quality_scores,
    extract_text_features,
)
from tests.llm.texts import (
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, records, sample_data_dir, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def held_out_accuracy(trainer, label_fn):
    features = np.column_stack(
        [np.random.default_rng(1).uniform(-1, 1, (4000, 4)), np.ones(4000)]
    )
    model = trainer.fit(features[:3000], label_fn(features[:3000]).astype(float))
    return (
        np.mean(
            (model.probabilities(features[3000:]) > 0.5) == label_fn(features[3000:])
        ),
        model,
    )


def test_main_effect_learns_non_monotonic_function():
    assert (
        held_out_accuracy(
            BoostingTrainer(pairs=0), lambda features: np.abs(features[:, 2]) < 0.4
        )[0]
        > 0.98
    )


def test_interaction_requires_pairwise_term_and_selects_correct_features():
    def has_opposite_signs(features):
        return features[:, 1] * features[:, 3] < 0

    accuracy, model = held_out_accuracy(BoostingTrainer(pairs=1), has_opposite_signs)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)
    assert held_out_accuracy(BoostingTrainer(pairs=0), has_opposite_signs)[0] < 0.6


def test_text_features_match_hand_computed_values():
    features = {
        name: values.tolist()
        for name, values in extract_text_features(
            pa.array(["Go go 1!\nGo go 1!", "", "1!"])
        ).items()
    }
    assert features["words"] == [6, 0, 1]
    assert features["upper_share"] == [2 / 17, 0, 0]
    assert features["symbol_share"] == [2 / 17, 0, 1 / 2]
    assert features["stutter_share"] == [2 / 6, 0, 0]
    assert features["top_word_repeats"] == [3 / 6, 0, 0]
    assert features["repeated_trigram_share"] == [1 / 4, 0, 0]
    assert features["repeated_line_share"] == [1 / 2, 0, 0]


def test_detects_low_quality_text_and_scores_edge_case_rows(spark):
    texts = [
        generate_text(n, 30 + n) if n % 4 else f"{generate_text(n, 2)} " * (15 + n)
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (120, 0),
    ]
    docs = with_conflicting_columns(make_corpus(spark, [*texts, None]))
    model = fit_quality(
        docs.union(docs),
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
    )
    scores = dict(to_sorted_tuples(docs.select("doc_id", predict_quality(model))))
    assert [scores[n] > 0.5 for n in range(100, 120)] == [
        n % 4 > 0 for n in range(100, 120)
    ]
    edge_case_scores = to_sorted_tuples(
        make_edge_case_corpus(spark).select(predict_quality(model))
    )
    assert len(edge_case_scores) == make_edge_case_corpus(spark).count() and all(
        0 <= score <= 1 for (score,) in edge_case_scores
    )
    assert to_sorted_tuples(make_corpus(spark, []).select(predict_quality(model))) == []


def test_empty_training_set_yields_neutral_score(spark):
    model = fit_quality(make_corpus(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert to_sorted_tuples(
        make_corpus(spark, ["kalo"]).select(predict_quality(model))
    ) == [(0.5,)]


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    assert (
        np.mean([row["predicted"] == row["quality"] for row in records(held_out_df)])
        > 0.95
    )

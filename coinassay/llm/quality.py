"""Text quality scoring with an additive model over surface features.

The score is a sum of lookup table entries, one per feature and per pairwise interaction, so any
prediction can be explained by inspecting the tables.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from coinassay.llm.additive_model import AdditiveModel, BoostingTrainer
from coinassay.llm.blocks import (
    WHITESPACE,
    apply_text_udf,
    hash_shingles,
    encode_utf8,
    hash_words,
)
from coinassay.llm.corpus import (
    prepare_binary_labels,
    documents,
    held_out,
    read_table,
    sample_training_documents,
)

THRESHOLD = 0.3

# Character classes by byte value. Each byte is assigned to the first class that contains it.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "stop": b".,;:?",
    "symbol": bytes(range(128)),
    "non_ascii": bytes(range(256)),
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        [code in members for members in _CHAR_CLASSES.values()].index(True)
        for code in range(256)
    ]
)


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute features for a batch of full texts, in the order that the model's terms index them."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    encoded = encode_utf8(texts)
    words = hash_words(texts)
    lines = hash_words(texts, b"\r\n")
    class_counts = np.bincount(
        encoded.rows * len(_CHAR_CLASSES) + _BYTE_TO_CHAR_CLASS[encoded.values],
        minlength=len(encoded) * len(_CHAR_CLASSES),
    )
    trigrams, (vocabulary, word_counts) = hash_shingles(words, 3), words.distinct()
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1][words.sizes > 0]] = False
    return {
        "words": words.sizes,
        "bytes_per_word": safe_divide(encoded.sizes, words.sizes),
        "words_per_line": safe_divide(words.sizes, lines.sizes),
        **{
            f"{name}_share": safe_divide(
                class_counts[i :: len(_CHAR_CLASSES)], encoded.sizes
            )
            for i, name in enumerate(_CHAR_CLASSES)
        },
        # Herdan's C, which unlike the type-token ratio barely decreases with text length.
        "vocabulary_richness": np.log(vocabulary.sizes + 2) / np.log(words.sizes + 2),
        "top_word_repeats": safe_divide(
            vocabulary.reduce(np.maximum, word_counts - 1), words.sizes
        ),
        "stutter_share": safe_divide(
            words.reduce(np.add, repeats_previous), words.sizes
        ),
        "repeated_trigram_share": safe_divide(
            trigrams.sizes - trigrams.distinct()[0].sizes, trigrams.sizes
        ),
        "repeated_line_share": safe_divide(
            lines.sizes - lines.distinct()[0].sizes, lines.sizes
        ),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    trainer: BoostingTrainer = BoostingTrainer(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` on a uniform sample of at most ``max_documents``.

    Null ids and null labels are ignored, and conflicting labels for an id resolve to the positive (good) label.
    With no training examples, every document scores 0.5.
    """
    binary_labels, class_counts = prepare_binary_labels(labels, "quality")
    sample = sample_training_documents(
        docs,
        binary_labels,
        dict.fromkeys(class_counts, sum(class_counts.values())),
        max_documents,
    )
    features = apply_text_udf(
        lambda texts: pa.array(list(_build_feature_matrix(texts))), "array<double>"
    )
    table = (
        sample.select("doc_id", "label", features.alias("inputs"))
        .toArrow()
        .sort_by("doc_id")
    )
    return trainer.fit(
        np.array(table["inputs"].to_pylist(), order="F"),
        table["label"].to_numpy().astype(float),
    )


def predict_quality(model: AdditiveModel) -> Column:
    """Return the probability that a row is high quality, based only on its full ``text``. Null is treated as empty."""
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one fifth of the labels for evaluation."""
    docs = documents(spark, data_dir)
    is_held_out = held_out(5, 0)
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select("doc_id", is_held_out, predict_quality(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

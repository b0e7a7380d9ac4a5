"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013), whose L1 penalty leaves most of them at zero. Temperature scaling, fitted on a held-out calibration
set, converts the logits into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    substr,
    when,
)

from coinassay.llm.blocks import (
    NON_ALPHANUMERIC,
    RaggedArray,
    iter_text_blocks,
    pad_texts,
    apply_text_udf,
    encode_utf8,
)
from coinassay.llm.corpus import (
    documents,
    held_out,
    sample_training_documents,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
LONGEST_NGRAM = 3
# N-grams are hashed to this many bits, which leaves room in a 32-bit key for the row index within a block.
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
# One in this many sampled documents is held out for temperature calibration.
CALIBRATION_FOLDS = 5
EXCERPT_CHARS = 32

_NON_LETTERS = NON_ALPHANUMERIC + b"0123456789"
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_KNUTH_MULTIPLIER = np.uint32(2654435761)


def count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each lowercased text's distinct hashed n-grams and their counts. ASCII non-letters are word separators."""
    lowercased = pad_texts(pc.utf8_lower(texts))
    decoded = encode_utf8(lowercased).values.tobytes().translate(_TO_SPACES).decode()
    code_points = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], pc.utf8_length(lowercased).to_numpy())
    is_space = code_points == ord(" ")
    keep_mask = np.concatenate(
        [[True], ~(is_space[1:] & is_space[:-1]) | (row_keys[1:] != row_keys[:-1])]
    )
    code_points = code_points[keep_mask]
    row_keys = row_keys[keep_mask]

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * _KNUTH_MULTIPLIER
        within_text = row_keys[: len(hashes)] == row_keys[offset:]
        keys.append((row_keys[offset:] | (hashes >> (32 - FEATURE_BITS)))[within_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        RaggedArray(
            unique_keys & (FEATURES - 1), np.searchsorted(unique_keys, row_start_keys)
        ),
        counts,
    )


def _tf_idf(ngrams: RaggedArray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF values with sublinear term frequency, L2-normalised per row."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams.values]
    return values / np.repeat(
        np.sqrt(ngrams.reduce(np.add, values * values)), ngrams.sizes
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(-1, keepdims=True))


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    idf: np.ndarray
    # The features with a non-zero weight, and their weights per language.
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: RaggedArray, values: np.ndarray) -> np.ndarray:
        weight_indices = np.full(FEATURES, -1, np.int32)
        weight_indices[self.features] = np.arange(len(self.features))
        weight_indices = weight_indices[ngrams.values]
        matched = np.flatnonzero(weight_indices >= 0)
        active, values = (
            RaggedArray(
                weight_indices[matched], np.searchsorted(matched, ngrams.offsets)
            ),
            values[matched],
        )
        return np.column_stack(
            [
                active.reduce(np.add, weights[active.values] * values)
                for weights in self.weights.T
            ]
        ).astype(float)

    def predict(self, texts: pa.Array) -> pa.Array:
        ngrams, counts = count_ngrams(texts)
        probs = np.exp(
            _log_softmax(
                self.logits(ngrams, _tf_idf(ngrams, counts, self.idf))
                / self.temperature
            )
        )
        predicted_languages = pa.array(self.languages).take(probs.argmax(1))
        return pa.StructArray.from_arrays(
            [predicted_languages, probs.max(1)], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader optimizer with per-coordinate learning rates and an elastic-net penalty."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def _weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray, int]],
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on examples of (distinct feature indices, feature values, label)."""
        grad_sums, sq_grad_sums = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                active, values, label = examples[example_index]
                old_sums = grad_sums.take(active, 0)
                old_sq_sums = sq_grad_sums.take(active, 0)
                weights = self._weights(old_sums, old_sq_sums)
                errors = np.exp(_log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                sq_grad_sums[active] = new_sq_sums = old_sq_sums + gradient * gradient
                grad_sums[active] = (
                    old_sums
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._weights(grad_sums, sq_grad_sums)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature minimising cross-entropy. As in Platt scaling, the n labels are smoothed by 1/(n+2)."""
    smoothing = 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        log_probs = _log_softmax(logits / temperature)
        return (
            -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
            - smoothing * log_probs.mean()
        )

    return float(min(np.geomspace(1 / 20, 20, 121), key=loss))


def _compute_idf(docs: DataFrame, n_documents: int) -> np.ndarray:
    """Compute IDF over all documents. Each task emits one count per feature, however many documents it reads."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FEATURES, np.int64)
        for block in (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        ):
            np.add.at(totals, count_ngrams(block)[0].values, 1)
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": seen_features, "documents": totals[seen_features]}
        )

    texts = docs.select(make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_doc_frequencies, "feature bigint, documents bigint"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_frequencies = np.zeros(FEATURES)
    doc_frequencies[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + doc_frequencies))).astype(np.float32)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _build_training_examples(sample: DataFrame, idf: np.ndarray) -> pa.Table:
    """Build TF-IDF vectors for each full text and for an excerpt from its middle, so training covers short texts."""

    def vectorise(texts: pa.Array) -> pa.Array:
        ngrams, counts = count_ngrams(texts)
        values = RaggedArray(_tf_idf(ngrams, counts, idf), ngrams.offsets)
        return pa.StructArray.from_arrays(
            [ngrams.to_lists(), values.to_lists()], ["ngrams", "values"]
        )

    excerpt = substr("text", (length("text") / 2).cast("int"), lit(EXCERPT_CHARS))
    texts = sample.select(
        "doc_id", "label", posexplode(array("text", excerpt)).alias("part", "text")
    )
    vector = apply_text_udf(vectorise, "ngrams array<int>, values array<float>").alias(
        "vector"
    )
    examples = texts.filter(_has_letter()).select("doc_id", "part", "label", vector)
    return examples.select("*", "vector.*").drop("vector").toArrow()


def fit_language_identifier(
    docs: DataFrame,
    max_documents: int = 4000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` of documents with a non-null ``lang`` and ``doc_id``.

    Document frequencies are computed over all of them. The weights and temperature are fitted on a sample of at
    most ``max_documents``, balanced across languages. With no training examples, the model always predicts ``und``.
    """
    labelled_docs = docs.dropna(subset=["doc_id", "lang"]).select(
        "doc_id", col("lang").cast("string").alias("label"), "text"
    )
    label_counts = dict(labelled_docs.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(labelled_docs, sum(label_counts.values()))
    table = (
        _build_training_examples(
            sample_training_documents(
                labelled_docs, labelled_docs, label_counts, max_documents
            ),
            idf,
        )
        if label_counts
        else None
    )
    if not table:
        return LanguageIdentifier(
            (UNDETERMINED,), idf, np.zeros(0, int), np.zeros((0, 1), np.float32)
        )

    table = table.sort_by([(name, "ascending") for name in ("label", "doc_id", "part")])
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    ngrams = RaggedArray.of_lists(table["ngrams"])
    values = RaggedArray.of_lists(table["values"])
    # Number documents within each language, so a language with very few documents keeps them all for training.
    doc_numbers = np.cumsum(table["part"].to_numpy() == 0)
    is_calibration = (
        doc_numbers - doc_numbers[np.searchsorted(labels, labels)] + 1
    ) % CALIBRATION_FOLDS == 0

    is_observed = np.bincount(ngrams.values, minlength=FEATURES) > 0
    weight_indices = np.cumsum(is_observed, dtype=np.int32) - 1
    examples = [
        (weight_indices[ngrams[row]], values[row], labels[row])
        for row in np.flatnonzero(~is_calibration)
    ]
    weights = optimizer.fit(examples, is_observed.sum(), len(languages))
    is_nonzero = weights.any(1)
    model = LanguageIdentifier(
        tuple(languages),
        idf,
        np.flatnonzero(is_observed)[is_nonzero],
        np.asfortranarray(weights[is_nonzero]),
    )
    if not is_calibration.any():
        return model
    logits = model.logits(ngrams, values.values)
    return replace(
        model,
        temperature=fit_temperature(logits[is_calibration], labels[is_calibration]),
    )


def with_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and ``score``, its probability.

    Null texts and texts without letters get ``und`` with a score of 0. Ties go to the language that
    sorts first. Duplicate rows are preserved, and existing columns with these two names are overwritten.
    """
    prediction = apply_text_udf(model.predict, "lang_pred string, score double")
    can_predict = _has_letter() & lit(model.languages != (UNDETERMINED,))
    return docs.withColumns(
        {
            "lang_pred": when(can_predict, prediction["lang_pred"]).otherwise(
                UNDETERMINED
            ),
            "score": when(can_predict, prediction["score"]).otherwise(0.0),
        }
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one third held out of training for evaluation."""
    docs = documents(spark, data_dir)
    is_held_out = held_out(3, 1)
    model = fit_language_identifier(docs.filter(~is_held_out))
    return with_language(docs, model).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )

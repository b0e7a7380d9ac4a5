"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each sliding window of a document is
compressed with both, and counts as evidence if it compresses better with the toxic dictionary. A document's score
is the calibrated evidence of its highest-scoring span, so a toxic passage is not diluted by the surrounding text.

Zstandard's built-in trainer keeps the most frequent content, which is common to both classes and masks the few
words that differ. Instead, each dictionary is built from the most discriminative segments for its class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    element_at,
    explode,
    expm1,
    ln,
    log1p,
    posexplode_outer,
    zeroifnull,
)

from coinassay.llm.blocks import (
    NON_ALPHANUMERIC,
    RaggedArray,
    pad_texts,
    apply_text_udf,
    concat_ranges,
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
from coinassay.operators import skew
from coinassay.session import materialize_small

THRESHOLD = 0.3

# Zstandard stores fewer than 64 literals uncompressed, so a window's compressed size depends only on its matches.
WINDOW_BYTES = 60
STRIDE_BYTES = 48
# Leading zero padding keeps a window from being stored raw, which would hide a small saving.
LEAD_BYTES = 24
# A segment is a word prefix, including word boundaries. Even the longest fits entirely within some window.
SEGMENT_BYTES = range(6, WINDOW_BYTES - STRIDE_BYTES + 2)

# Candidate thresholds, in bytes saved, for a window to count as evidence. Calibration selects one.
SAVING_CANDIDATES = (1, 2, 3, 4)
# A window's weight grows per byte saved, up to this cap. It takes PATIENCE clean windows to offset the maximum weight.
FULL_WEIGHT_BYTES = 4
PATIENCE = 32

_SPACE = ord(" ")
_TO_SPACES = bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC))


def _normalise_texts(texts: pa.Array) -> RaggedArray:
    encoded = encode_utf8(pad_texts(pc.utf8_lower(texts)))
    return RaggedArray(
        np.frombuffer(encoded.values.tobytes().translate(_TO_SPACES), np.uint8),
        encoded.offsets,
    )


def _encode_word_checksums(data: np.ndarray) -> np.ndarray:
    """Replace each byte with a running checksum of its word, anchoring matches to word starts.

    For example, "loser" does not match inside "closer". The polynomial permutes the byte values, so distinct
    letters stay distinct.
    """
    prefix_sums = np.cumsum(data * (2 * data + 1), dtype=np.uint8)
    spaces = np.flatnonzero(data == _SPACE)
    return (
        prefix_sums
        - np.repeat(prefix_sums[spaces], np.diff(spaces, append=len(data)))
        + _SPACE
    )


def _build_sliding_windows(texts: pa.Array) -> RaggedArray:
    """Split each text into overlapping windows, as rows of bytes. An empty text still gets one window."""
    data = _normalise_texts(texts)
    counts = np.maximum(
        1, -((WINDOW_BYTES - STRIDE_BYTES - data.sizes) // STRIDE_BYTES)
    )
    offsets = np.cumsum(counts + 1) - (counts + 1)
    padded = np.zeros((counts + 1).sum() * STRIDE_BYTES, np.uint8)
    padded[concat_ranges(offsets * STRIDE_BYTES, data.sizes)] = _encode_word_checksums(
        data.values
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[
        ::STRIDE_BYTES
    ][concat_ranges(offsets, counts)]
    return RaggedArray.of_sizes(np.pad(windows, ((0, 0), (LEAD_BYTES, 0))), counts)


def _compressed_lengths(windows: np.ndarray, dictionary_bytes: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=SEGMENT_BYTES[0],
        window_log=17,
        hash_log=16,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    count, width = windows.shape
    buffer_segments = np.column_stack(
        [np.arange(count) * width, np.full(count, width)]
    ).astype(np.uint64)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(windows.tobytes(), buffer_segments.tobytes())
    )
    return np.fromiter(map(len, frames), np.int64, count)


def _max_subarray_sum(weights: RaggedArray) -> np.ndarray:
    """Return the maximum sum of consecutive weights in each row, floored at 0."""
    prefix_sums = (
        np.cumsum(weights.values) - weights.rows * np.abs(weights.values).sum()
    )
    return np.maximum(
        weights.reduce(
            np.maximum,
            prefix_sums - np.minimum.accumulate(prefix_sums - weights.values),
        ),
        0,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of two raw zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return, per text, the maximum span evidence for each of ``SAVING_CANDIDATES``, then the log window count."""
        windows = _build_sliding_windows(texts)
        bytes_saved = _compressed_lengths(
            windows.values, self.ordinary
        ) - _compressed_lengths(windows.values, self.toxic)
        features = []
        for min_saving in SAVING_CANDIDATES:
            weights = (
                np.clip(bytes_saved - min_saving + 1, 0, FULL_WEIGHT_BYTES) * PATIENCE
                - FULL_WEIGHT_BYTES
            )
            features.append(
                _max_subarray_sum(RaggedArray(weights, windows.offsets))
                / (FULL_WEIGHT_BYTES * PATIENCE)
            )
        return np.column_stack([*features, np.log(windows.sizes)])


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    min_saving: int
    # Log-odds intercept, evidence and length coefficients. Length is included as longer texts have more chance matches.
    coefficients: tuple[float, float, float]
    # Maximum log length seen during calibration. Lengths are clipped to it to avoid extrapolating.
    longest: float

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.dictionaries.measure(texts)
        intercept, evidence_coef, length_coef = self.coefficients
        evidence = features[:, SAVING_CANDIDATES.index(self.min_saving)]
        length = np.minimum(features[:, -1], self.longest)
        return pa.array(
            _sigmoid(intercept + evidence_coef * evidence + length_coef * length)
        )


def _extract_segments(texts: pa.Array) -> pa.Array:
    """Extract each text's distinct segments and a MinHash ``family`` key that near-duplicates usually share."""
    data = _normalise_texts(texts)
    shingles = hash_shingles(hash_words(texts), 5)
    word_sets = (
        {b" %b " % word for word in data[row].tobytes().split()}
        for row in range(len(data))
    )
    segments = [
        sorted(
            {
                word[:size]
                for word in words
                for size in SEGMENT_BYTES
                if size <= len(word)
            }
        )
        for words in word_sets
    ]
    minhashes = shingles.reduce(np.minimum, shingles.values).view(np.int64)
    return pa.StructArray.from_arrays(
        [minhashes, pa.array(segments, pa.list_(pa.binary()))], ["family", "segments"]
    )


def train_dictionaries(
    sample: DataFrame,
    max_segments: int = 4000,
    min_lift: float = 5,
    min_log_likelihood: float = 8,
) -> CompressionDictionaries:
    """Train both dictionaries on rows of ``text`` and a boolean ``label``. Each near-duplicate group counts once.

    Each class gets up to ``max_segments`` statistically significant segments that are over ``min_lift`` times as
    frequent in it as in the other class. It also gets the neutral prefixes of the other class's segments, so that
    those prefixes give neither dictionary an advantage.
    """
    segmented = sample.select(
        "label",
        apply_text_udf(
            _extract_segments, "family bigint, segments array<binary>"
        ).alias("cut"),
    )
    deduplicated = (
        segmented.select("label", "cut.*")
        .groupBy("label", "family")
        .agg(F.min("segments").alias("segments"))
    )
    counts, totals = materialize_small(
        deduplicated.select("label", explode("segments").alias("segment"))
        .groupBy("segment")
        .agg(
            count_if("label").alias("toxic"), count_if(~col("label")).alias("ordinary")
        ),
        toxic=F.sum("toxic"),
        ordinary=F.sum("ordinary"),
    )

    def select_segments(target: str, other: str) -> list[bytes]:
        if not (totals[target] and totals[other]):
            return []
        rates = {name: col(name) / totals[name] for name in (target, other)}
        pooled_rate = (col(target) + col(other)) / (totals[target] + totals[other])
        log_likelihood = sum(
            zeroifnull(col(name) * ln(rates[name] / pooled_rate)) for name in rates
        )
        candidates = counts.filter(
            (rates[target] > min_lift * rates[other])
            & (log_likelihood >= min_log_likelihood)
        )
        return [
            bytes(row.segment)
            for row in candidates.orderBy(log_likelihood.desc(), "segment").take(
                max_segments
            )
        ]

    def build_dictionary(segments: list[bytes], other_segments: set[bytes]) -> bytes:
        prefixes = {
            segment[:size] for segment in other_segments for size in SEGMENT_BYTES
        }
        neutral = [
            prefix
            for prefix in sorted(prefixes)
            if not any(prefix[:size] in other_segments for size in SEGMENT_BYTES)
        ]
        # Matches near the end of a dictionary are the cheapest to encode, so the most discriminative segments go last.
        encoded = [
            _encode_word_checksums(np.frombuffer(segment, np.uint8)).tobytes()
            for segment in neutral + segments[::-1]
        ]
        return b"\1".join([b"\1" * 8, *encoded, b"\1" * 8])

    toxic = select_segments("toxic", "ordinary")
    ordinary = select_segments("ordinary", "toxic")
    return CompressionDictionaries(
        build_dictionary(toxic, set(ordinary)), build_dictionary(ordinary, set(toxic))
    )


def _fit_logistic(
    features: np.ndarray, positives: np.ndarray, counts: np.ndarray, ridge: float = 0.1
) -> tuple[float, tuple]:
    """Fit a logistic regression to binned ``counts`` by Newton's method and return the loss and coefficients."""

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + ridge / 2 * coefficients @ coefficients
        )

    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * probabilities - positives) + ridge * weights
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return compute_loss(weights), tuple(weights.tolist())


def _calibrate(
    docs: DataFrame,
    labels: DataFrame,
    label_count: int,
    dictionaries: CompressionDictionaries,
) -> ToxicityModel:
    """Fit the saving threshold and coefficients on all labelled documents, collecting only coarsely binned counts."""
    features = apply_text_udf(
        lambda texts: pa.array(list(dictionaries.measure(texts))), "array<double>"
    ).alias("measures")
    if label_count <= skew.BROADCAST_ROWS:
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(labels), "doc_id")
            .select("label", features)
        )
    else:
        # Compute features before the join to avoid shuffling the full corpus text.
        examples = docs.select("doc_id", features).join(labels, "doc_id")
    bins = (
        examples.select(
            "label",
            element_at("measures", -1).alias("length"),
            posexplode_outer("measures"),
        )
        .filter(col("pos") < len(SAVING_CANDIDATES))
        .groupBy(
            "pos",
            expm1(F.round(log1p("col"), 1)).alias("evidence"),
            F.round("length").alias("length"),
        )
        .agg(count_if("label"), F.count("*"))
        .collect()
    )
    saving_index, evidence, length, positives, counts = (
        np.array(sorted(map(tuple, bins)), float).reshape(-1, 5).T
    )
    if not positives.any():
        return ToxicityModel(
            dictionaries, SAVING_CANDIDATES[0], (-np.inf, 0.0, 0.0), 0.0
        )
    # Centre the length so that it is not collinear with the intercept.
    mean_length = float(np.average(length, weights=counts))
    design_matrix = np.column_stack(
        [np.ones(len(counts)), evidence, length - mean_length]
    )
    fits = [
        _fit_logistic(
            *(array[saving_index == i] for array in (design_matrix, positives, counts))
        )
        for i in range(len(SAVING_CANDIDATES))
    ]
    (_, (intercept, evidence_coef, length_coef)), min_saving = min(
        zip(fits, SAVING_CANDIDATES)
    )
    coefficients = intercept - length_coef * mean_length, evidence_coef, length_coef
    return ToxicityModel(dictionaries, min_saving, coefficients, float(length.max()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 6000
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic``.

    The dictionaries are trained on a balanced sample of at most ``max_documents``; the thresholds are calibrated
    on all labelled documents. Null ids and null labels are ignored, and conflicting labels for an id resolve to
    toxic. With no toxic examples, every document scores 0.
    """
    binary_labels, class_counts = prepare_binary_labels(labels, "toxic")
    dictionaries = train_dictionaries(
        sample_training_documents(docs, binary_labels, class_counts, max_documents)
    )
    return _calibrate(docs, binary_labels, sum(class_counts.values()), dictionaries)


def predict_toxicity(model: ToxicityModel) -> Column:
    """Return the probability that a row is toxic, based only on its full ``text``. Null is treated as empty."""
    return apply_text_udf(model.scores, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, with all columns. Duplicate rows are all kept or all dropped."""
    return docs.filter(predict_toxicity(model) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one quarter of the labels for evaluation."""
    docs = documents(spark, data_dir)
    is_held_out = held_out(4, 2)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select("doc_id", is_held_out, predict_toxicity(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

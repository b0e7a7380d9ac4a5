"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Smoothing is
interpolated absolute discounting with a discount of one:

    P(word | context) = (count - 1 + followers * P(word | shorter context)) / (kept + followers)

``followers`` is the number of distinct words seen after the context and ``kept`` is the sum of their
discounted counts. Singleton n-grams, which are the majority, therefore need no entry. All three values are
read from the filter by repeated probes. The base distribution is an exact unigram model with add-one smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    isnotnull,
    lit,
    log10,
    when,
    xxhash64,
    zeroifnull,
)

from coinassay.llm.blocks import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_words_batched,
    byte_lengths,
    find_sorted_indices,
    release_unused_memory,
    mix64,
    iter_batch_slices,
)
from coinassay.llm.corpus import documents, held_out, text_or_empty
from coinassay.llm.count_filter import (
    SHARD_MASK,
    CountFilter,
    FilterLayout,
    build_filter,
)
from coinassay.operators.frames import union_all
from coinassay.operators.skew import skew_join
from coinassay.session import materialize

# End-of-text token. As a context, it also serves as the start-of-text marker.
END_TOKEN = 0
# N-grams identify a word by 32 bits of its hash. These two out-of-range sentinels are the keys of a context's totals.
KEPT, FOLLOWERS = -1, -2

# Bytes of text that a task aggregates before emitting partial counts, and that it scores per batch.
COUNTING_BATCH_BYTES = 3 * 2**20
SCORING_BATCH_BYTES = 2 * 2**20
# Tokens with at most this count are cheaper to join than to broadcast, regardless of corpus size.
RARE_COUNT = 2
# Approximate number of tokens whose n-grams are aggregated in one bucket.
BUCKET_TOKENS = 2**19


def _iter_tokenised_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield batches of about ``batch_bytes`` bytes of text, together with their tokens."""
    for batch in batches:
        for batch_slice in iter_batch_slices(byte_lengths(batch["text"]), batch_bytes):
            words = hash_words_batched(batch["text"][batch_slice])
            tokens = np.insert(
                words.values.view(np.int64), words.offsets[1:], END_TOKEN
            )
            yield batch[batch_slice], RaggedArray.of_sizes(tokens, words.sizes + 1)
        release_unused_memory()


def _hash_contexts(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Hash each token's contexts of length 1 to ``order - 1``. All of a token's hashes end in the same shard bits."""
    prev_tokens = np.roll(tokens, 1)
    contexts = [prev_tokens]
    for length in range(2, order):
        prefix_hashes = np.where(
            prev_tokens == END_TOKEN, length, np.roll(contexts[-1], 1)
        )
        hashes = mix64(
            prefix_hashes.view(np.uint64) * GOLDEN_GAMMA + prev_tokens.view(np.uint64)
        ).view(np.int64)
        contexts.append((hashes & ~SHARD_MASK) | (prev_tokens & SHARD_MASK))
    return contexts


def _low_32_bits(values: np.ndarray) -> np.ndarray:
    return values & (2**32 - 1)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """The exact ``count`` of every ``token``. The most frequent are also broadcast, as sorted tokens and counts."""

    counts: DataFrame
    size: int
    tokens: int
    common: Broadcast


def _lookup_common_counts(
    common_broadcast: Broadcast, tokens: np.ndarray
) -> np.ndarray:
    """Return each token's count, or 0 if it is not among the broadcast common tokens."""
    (common_tokens, counts), (unique_tokens, token_indices) = (
        common_broadcast.value,
        _dictionary_encode(tokens),
    )
    sort_order = np.argsort(unique_tokens)
    match_indices = find_sorted_indices(common_tokens, unique_tokens[sort_order])
    token_counts = np.zeros(len(unique_tokens), np.int64)
    token_counts[sort_order[match_indices >= 0]] = counts[
        match_indices[match_indices >= 0]
    ]
    return token_counts[token_indices]


def _count_tokens(texts: DataFrame, max_common: int) -> Vocabulary:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _iter_tokenised_batches(batches, 3 * COUNTING_BATCH_BYTES):
            yield pa.record_batch(
                list(np.unique(tokens.values, return_counts=True)), ["token", "count"]
            )

    partial_counts = texts.mapInArrow(count_partition, "token bigint, count bigint")
    counts, metrics = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
    )
    # N tokens have fewer than sqrt(2N) distinct counts, which bounds the rows collected to the driver.
    histogram = sorted(
        counts.groupBy(col("count").alias("seen")).count().collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([n_tokens for _, n_tokens in histogram]), max_common, "right"
    )
    rare_threshold = max(
        RARE_COUNT, histogram[cutoff_index].seen if cutoff_index < len(histogram) else 0
    )
    common_counts = (
        counts.filter(col("count") > rare_threshold).toArrow().sort_by("token")
    )
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        tuple(column.to_numpy() for column in common_counts.columns)
    )
    return Vocabulary(counts, metrics["rows"], metrics["tokens"] or 0, common_broadcast)


def _merge_partial_counts(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts into discounted n-gram counts and per-context totals."""
    partial_counts = pa.table(
        {name: pc.list_flatten(bucket[name]) for name in ("context", "word", "count")}
    )
    merged_counts = partial_counts.group_by(
        ["context", "word"], use_threads=False
    ).aggregate([("count", "sum")])
    contexts, words, counts = (
        merged_counts[name].to_numpy().astype(np.int64)
        for name in ("context", "word", "count_sum")
    )
    del partial_counts, merged_counts
    release_unused_memory()
    unique_contexts, context_indices = _dictionary_encode(contexts)
    entries = {
        "context": [contexts, unique_contexts, unique_contexts],
        "word": [
            _low_32_bits(words),
            np.full(len(unique_contexts), KEPT),
            np.full(len(unique_contexts), FOLLOWERS),
        ],
        "count": [
            counts - 1,
            np.bincount(context_indices, counts - 1).astype(np.int64),
            np.bincount(context_indices),
        ],
    }
    table = pa.table({name: np.concatenate(parts) for name, parts in entries.items()})
    return table.filter(pc.greater(table["count"], 0))


def _count_ngrams(texts: DataFrame, vocabulary: Vocabulary, order: int) -> DataFrame:
    """Compute the filter's entries. Counts are shuffled as one array per bucket, far cheaper than one row each.

    N-grams are bucketed by the last word of their context. Common words are salted across several buckets.
    """
    common_broadcast = vocabulary.common
    n_buckets = 1 + vocabulary.tokens * (order - 1) // BUCKET_TOKENS
    max_per_bucket = 1 + BUCKET_TOKENS // (4 * (order - 1))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _iter_tokenised_batches(batches, COUNTING_BATCH_BYTES):
            contexts = _hash_contexts(tokens.values, order)
            for context_hashes in contexts:
                unique_contexts, context_indices = _dictionary_encode(context_hashes)
                last_words = np.empty_like(unique_contexts)
                last_words[context_indices] = contexts[0]
                n_salts = (
                    1
                    + _lookup_common_counts(common_broadcast, last_words)
                    // max_per_bucket
                )
                ngrams, counts = np.unique(
                    (context_indices << 32) | _low_32_bits(tokens.values),
                    return_counts=True,
                )
                context_indices = ngrams >> 32
                words = _low_32_bits(ngrams)
                bucket_ids = (
                    (last_words % n_buckets)[context_indices]
                    + words % n_salts[context_indices]
                ) % n_buckets
                sorted_keys = np.sort((bucket_ids << 32) | np.arange(len(bucket_ids)))
                unique_buckets, sizes = np.unique(sorted_keys >> 32, return_counts=True)
                columns = (
                    unique_contexts[context_indices],
                    words.astype(np.uint32),
                    counts.astype(np.int32),
                )
                list_arrays = [
                    RaggedArray.of_sizes(
                        column[_low_32_bits(sorted_keys)], sizes
                    ).to_lists()
                    for column in columns
                ]
                yield pa.record_batch(
                    [unique_buckets, *list_arrays],
                    ["bucket", "context", "word", "count"],
                )

    partial_counts = texts.mapInArrow(
        count_partition,
        "bucket bigint, context array<bigint>, word array<int>, count array<int>",
    )
    merged_counts = partial_counts.groupBy("bucket").applyInArrow(
        _merge_partial_counts, "context bigint, word bigint, count bigint"
    )
    entries, _ = materialize(merged_counts)

    # A context with only singleton n-grams backs off entirely to the shorter context, so it needs no entry.
    total_aggs = [
        F.sum(when(col("word") == key, col("count"))).alias(str(key))
        for key in (KEPT, FOLLOWERS)
    ]
    context_totals, _ = materialize(
        entries.filter(col("word") < 0)
        .groupBy("context")
        .agg(*total_aggs)
        .dropna()
        .unpivot("context", None, "word", "count")
        .withColumn("word", col("word").cast("bigint"))
    )
    return entries.filter(col("word") >= 0).unionByName(context_totals)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    vocabulary: Vocabulary
    ngrams: CountFilter


def train_language_model(
    docs: DataFrame, order: int = 2, max_common: int = 2**21, **filter_options
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in ``text``. Nulls are treated as empty; duplicate rows all count.

    ``max_common`` limits how many tokens have their exact counts broadcast. The rest are joined, with the
    same result. ``filter_options`` are passed to ``build_filter``.
    """
    if order < 2:
        raise ValueError(
            "The order must be at least 2; the unigram score is always given beside it"
        )
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = _count_tokens(texts, max_common)
    return LanguageModel(
        order,
        vocabulary,
        build_filter(_count_ngrams(texts, vocabulary, order), **filter_options),
    )


def _compute_interpolation_terms(
    layout: FilterLayout,
    shard: np.ndarray,
    contexts: list[np.ndarray],
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two terms that give each token's probability as ``direct + backoff * unigram probability``."""
    direct = np.zeros(len(tokens))
    backoff = np.ones(len(tokens))
    # Look up a longer context only where the shorter one was found, which also filters out false positives.
    active = np.arange(len(tokens))
    for context_hashes in contexts:
        unique_contexts, indices = _dictionary_encode(context_hashes[active])
        discounted_totals, n_followers = (
            layout.counts(shard, unique_contexts, np.full(len(unique_contexts), key))
            for key in (KEPT, FOLLOWERS)
        )
        is_known = (discounted_totals * n_followers > 0)[indices]
        active = active[is_known]
        discounted_totals = discounted_totals[indices[is_known]]
        n_followers = n_followers[indices[is_known]]
        counts = np.minimum(
            layout.counts(shard, context_hashes[active], _low_32_bits(tokens[active])),
            discounted_totals,
        )
        direct[active] = (counts + n_followers * direct[active]) / (
            discounted_totals + n_followers
        )
        backoff[active] *= n_followers / (discounted_totals + n_followers)
    return direct, backoff


def _score_in_shard(
    texts: DataFrame, model: LanguageModel, shard_index: int
) -> DataFrame:
    """Score tokens whose context is in one shard. Per row, return sums for common tokens and arrays for the rest."""
    order = model.order
    layout = model.ngrams.shape
    common_broadcast = model.vocabulary.common
    unigram_denominator = model.vocabulary.tokens + model.vocabulary.size + 1
    shard = texts.sparkSession.sparkContext.broadcast(model.ngrams.load(shard_index))
    column_types = {
        "doc_id": dict(texts.dtypes)["doc_id"],
        "digest": "bigint",
        **dict.fromkeys(["n_common", "base_score", "score"], "double"),
        "token": "array<bigint>",
        **dict.fromkeys(["direct", "backoff"], "array<double>"),
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, all_tokens in _iter_tokenised_batches(batches, SCORING_BATCH_BYTES):
            contexts = _hash_contexts(all_tokens.values, order)
            in_shard = layout.shard_of(contexts[0]) == shard_index
            tokens, row_indices = all_tokens.values[in_shard], all_tokens.rows[in_shard]
            direct, backoff = _compute_interpolation_terms(
                layout, shard.value, [context[in_shard] for context in contexts], tokens
            )
            counts = _lookup_common_counts(common_broadcast, tokens)
            is_rare, unigram_probs = counts == 0, (counts + 1) / unigram_denominator
            terms = (
                1,
                np.log10(unigram_probs),
                np.log10(direct + backoff * unigram_probs),
            )
            common_sums = [
                np.bincount(
                    row_indices, np.where(is_rare, 0.0, term), len(batch)
                ).astype(float)
                for term in terms
            ]
            sizes = np.bincount(row_indices[is_rare], minlength=len(batch))
            rare_arrays = [
                RaggedArray.of_sizes(values[is_rare], sizes).to_lists()
                for values in (tokens, direct, backoff)
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["digest"], *common_sums, *rare_arrays],
                list(column_types),
            )

    scored, _ = materialize(
        texts.mapInArrow(
            score_partition, ", ".join(map(" ".join, column_types.items()))
        )
    )
    shard.destroy()
    return scored


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each full text.

    ``base_score`` comes from the exact unigram model and ``score`` from the n-gram model. Null and empty texts
    are scored as just the end token. Rows with the same id (including null) and the same text are
    deduplicated. Other columns are ignored. The texts are scanned once per filter shard.
    """
    vocabulary = model.vocabulary
    n_shards = model.ngrams.shape.shards
    texts = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    partial_scores = union_all(
        _score_in_shard(texts, model, shard_index) for shard_index in range(n_shards)
    )
    key_cols = ["doc_id", "digest"]

    rare_tokens = partial_scores.select(
        *key_cols, inline(arrays_zip("token", "direct", "backoff"))
    )
    unigram_prob = (zeroifnull("count") + 1) / (vocabulary.tokens + vocabulary.size + 1)
    rare_scores = skew_join(
        rare_tokens, vocabulary.counts, ["token"], key_cols, table_rows=vocabulary.size
    ).select(
        *key_cols,
        lit(0).alias("passes"),
        lit(1.0).alias("n_tokens"),
        isnotnull("count").cast("double").alias("n_known"),
        log10(unigram_prob).alias("base_score"),
        log10(col("direct") + col("backoff") * unigram_prob).alias("score"),
    )
    terms = rare_scores.union(
        partial_scores.select(
            *key_cols, lit(1), "n_common", "n_common", "base_score", "score"
        )
    )
    n_copies = F.sum("passes") / n_shards
    count_aggs = [
        (F.sum(name) / n_copies).cast("bigint").alias(name)
        for name in ("n_tokens", "n_known")
    ]
    score_aggs = [
        (F.sum(name) / n_copies).alias(name) for name in ("base_score", "score")
    ]
    return terms.groupBy(*key_cols).agg(*count_aggs, *score_aggs).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the corpus itself, with one seventh held out of training."""
    docs = documents(spark, data_dir)
    is_held_out = held_out(7, 2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )

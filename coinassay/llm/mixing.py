"""Source mixing by temperature sampling.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the original proportions and 0 weights
all sources equally. Each source then fills its quota of the token budget from permutations of its document
blocks, one permutation per epoch, so no document repeats until all have been used once.

A source of n documents has about sqrt(n) blocks of sqrt(n) documents. Only blocks are sorted within a source and
only documents within a block, so no task sorts more than that even if one source dominates the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from coinassay.llm.blocks import apply_text_udf, hash_words
from coinassay.llm.corpus import documents, pack, unpack_columns
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.session import materialize, materialize_small

# Relative tolerance so that floating-point error does not reduce a source's quota by one token.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-14


def word_count() -> Column:
    """Count the whitespace-separated words in the ``text`` column, returning 0 for null."""
    return apply_text_udf(lambda texts: pa.array(hash_words(texts).sizes), "bigint")


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the point closest to ``target`` that satisfies a monotone ``predicate``, which must hold at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def choose_exponent(
    sources_by_size: Mapping[int, int],
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the largest exponent up to 1 that meets ``target_entropy``, increased as needed to respect ``max_epochs``.

    ``sources_by_size`` maps a token count to the number of sources of that size. ``target_entropy`` is a
    fraction of the entropy of uniform weights.
    """
    sizes, source_counts = np.array(sorted(sources_by_size.items()), float).T

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def meets_target_entropy(exponent: float) -> bool:
        return -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        ) >= target_entropy * np.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= max_epochs * _ROUNDING_TOLERANCE_FACTOR

    if not is_within_max_epochs(1.0):
        raise ValueError(
            f"A budget of {budget} tokens takes more than {max_epochs} epochs of every source"
        )
    return max(
        _bisect(meets_target_entropy, 0.0, 1.0), _bisect(is_within_max_epochs, 1.0, 0.0)
    )


def _token_offset(window: WindowSpec) -> Column:
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n_tokens")


def _schedule_epoch_blocks(docs_with_blocks: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch until its quota is filled, returning each block's starting token offset."""
    epochs = sequence(
        lit(0), expr("greatest(quota - 1, 0) div source_tokens").cast("int")
    )
    permutation_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64("block", "epoch", lit(seed)), "block"
    )
    return (
        docs_with_blocks.groupBy("source", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "block_start",
            col("epoch") * col("source_tokens") + _token_offset(permutation_window),
        )
        .filter(col("block_start") < col("quota"))
        .select("source", "block", "epoch", "block_start")
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of ``budget`` tokens (by default the corpus total), with one row per document occurrence.

    Adds these columns, overwriting any with the same name: ``n_tokens``, the source's
    ``weight``, the zero-based ``epoch``, and a ``position`` between 0 and 1. When sorted by position,
    every contiguous range of the mixture has the target weights. No source exceeds its quota, and
    none falls short by more than one document.

    ``tokens`` is the per-row token count and defaults to the word count. Rows without tokens, such as null and empty
    texts, are dropped. A null ``source`` is treated as a separate source. Duplicate rows and rows with a null
    ``doc_id`` are treated as ordinary documents. The result is deterministic for the same rows and ``seed``.
    """
    packed_docs = pack(
        docs,
        doc_id=col("doc_id"),
        source=concat_ws("=", lit("source"), col("source").cast("string")),
        n_tokens=greatest(
            (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
        ),
    )
    doc_sizes = materialize(packed_docs.drop("row"))[0].filter(col("n_tokens") > 0)
    source_stats, metrics = materialize_small(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("source_tokens")
        ),
        tokens=F.sum("source_tokens"),
        largest=F.max("documents"),
    )
    # Sources totalling N tokens have fewer than sqrt(2N) distinct sizes, which bounds the rows collected to the driver.
    sources_by_size = dict(
        sorted(source_stats.groupBy("source_tokens").count().collect())
    )
    budget = (metrics["tokens"] or 0) if budget is None else budget
    exponent = (
        choose_exponent(sources_by_size, budget, target_entropy, max_epochs)
        if sources_by_size
        else 1.0
    )
    weight = F.pow("source_tokens", exponent) / (
        sum(count * size**exponent for size, count in sources_by_size.items()) or 1
    )
    source_stats = source_stats.withColumns(
        {"weight": weight, "quota": floor(weight * budget * _ROUNDING_TOLERANCE_FACTOR)}
    )
    hot_keys = detect_hot_keys(doc_sizes, ["source"], metrics["largest"] or 0)

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = skew_join(
            df,
            source_stats,
            ["source"],
            ["doc_id"],
            "inner",
            hot=hot_keys,
            table_rows=metrics["rows"],
        )
        doc_hash = xxhash64("doc_id", "n_tokens", lit(seed))
        return joined.withColumns(
            {"draw": doc_hash, "block": pmod(doc_hash, ceil(sqrt("documents")))}
        )

    block_keys = ["source", "block"]
    docs_with_offsets = assign_blocks(packed_docs).withColumn(
        "start", _token_offset(Window.partitionBy(*block_keys).orderBy("draw"))
    )
    occurrences = docs_with_offsets.join(
        _schedule_epoch_blocks(assign_blocks(doc_sizes), seed), block_keys
    )
    start = col("block_start") + col("start")
    length = col("n_tokens")
    return unpack_columns(
        occurrences.filter((length > 0) & (start + length <= col("quota"))),
        n_tokens=length,
        weight=col("weight"),
        epoch=col("epoch"),
        position=(start + length / 2) / col("quota"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a rebalanced source mixture the size of the corpus, listing each document occurrence and its position."""
    doc_sizes, _ = materialize(
        documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("n_tokens")
        )
    )
    return mix_sources(doc_sizes, tokens=col("n_tokens"))

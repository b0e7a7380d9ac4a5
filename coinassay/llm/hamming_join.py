"""A self-join of signatures within a Hamming distance, using multi-index hashing.

Based on Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Each signature is split
into chunks. By the pigeonhole principle, two signatures that differ in few symbols must have chunks with very
few mismatches. Each chunk is therefore indexed once per way of masking the allowed mismatches, which
guarantees that such signatures share keys.

They are in fact guaranteed to share several keys, say t. Each signature can thus skip its t - 1 most frequent
keys without missing a match, which prunes the large buckets that common passages would create.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from coinassay.llm.blocks import RaggedArray
from coinassay.llm.linkage import cluster_by_single_linkage
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.session import materialize_small


@dataclass(frozen=True)
class SignatureLayout:
    """A signature is ``chunks`` 64-bit integers, each of which packs ``chunk_symbols`` symbols of ``bits`` bits."""

    chunks: int = 32
    chunk_symbols: int = 4
    bits: int = 16
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.bits * self.chunk_symbols > 64
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "A chunk must fit 64 bits and have more symbols than it allows errors"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols, dtype=np.uint64) * self.bits

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Pack consecutive symbols into chunks, keeping only the low bits of each symbol."""
        grouped = symbols.astype(np.uint64).reshape(-1, self.chunk_symbols) & (
            2**self.bits - 1
        )
        return (grouped << self._shifts).sum(1).view(np.int64)

    def distances(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the pairwise Hamming distances, in symbols, between the signatures concatenated in ``chunks``."""
        mask = 2**self.bits - 1
        symbols = (chunks.view(np.uint64)[:, None] >> self._shifts & mask).astype(
            np.min_scalar_type(mask)
        )
        symbols = symbols.reshape(-1, self.symbols)
        return np.stack(
            [(symbols != signature).sum(1, dtype=np.uint16) for signature in symbols]
        )

    def masks(self) -> list[int]:
        """Return one bitmask per combination of positions in a chunk that are allowed to differ."""
        positions = range(self.chunk_symbols)
        symbol_masks = [
            [-(i not in ignored) for i in positions]
            for ignored in combinations(positions, self.chunk_errors)
        ]
        return self.pack(np.array(symbol_masks)).tolist()

    def keys_in_common(self, radius: int) -> int:
        """Return the minimum number of keys shared by two signatures within ``radius``.

        The worst case is when errors are spread evenly across chunks.
        """

        def count_shared_keys(errors: int) -> int:
            slack = self.chunk_errors - errors
            return math.comb(self.chunk_symbols - errors, slack) if slack >= 0 else 0

        errors_per_chunk, remainder = divmod(radius, self.chunks)
        return (self.chunks - remainder) * count_shared_keys(
            errors_per_chunk
        ) + remainder * count_shared_keys(errors_per_chunk + 1)


def _build_index_entries(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    keys = [
        xxhash64("chunk", lit(i), col("content").bitwiseAND(mask))
        for i, mask in enumerate(layout.masks())
    ]
    chunks = signatures.select(
        "node", posexplode("signature").alias("chunk", "content")
    )
    return chunks.select("node", explode(array(*keys)).alias("key"))


def _find_colliding_entries(
    signatures: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return entries sharing a key with another node, with the bucket's size (``crowd``) and minimum node (``leader``).

    Nearly all keys are unique, so aggregating and joining the counts back would shuffle the whole index twice.
    Only hot keys, which would overload a single task, are counted that way.
    """
    entries = _build_index_entries(signatures, layout)
    hot_keys = detect_hot_keys(entries, ["key"], signatures.count())
    is_hot = hot_keys.include(["key"])
    bucket_window = Window.partitionBy("key")
    aggregates = {"crowd": count("*"), "leader": F.min("node")}
    with_stats = entries.filter(~is_hot).withColumns(
        {name: agg.over(bucket_window) for name, agg in aggregates.items()}
    )
    if hot_keys:
        hot_entries = entries.filter(is_hot)
        bucket_stats = hot_entries.groupBy("key").agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        with_stats = with_stats.unionByName(
            skew_join(
                hot_entries,
                bucket_stats,
                ["key"],
                ["node"],
                hot=hot_keys,
                table_rows=len(hot_keys.pieces),
            )
        )
    return with_stats.filter(col("crowd") > 1)


def cluster_by_hamming_distance(
    signatures: DataFrame, radius: int, layout: SignatureLayout = SignatureLayout()
) -> DataFrame:
    """Find the connected components formed by signature pairs within ``radius`` symbols. No such pair is missed.

    ``signatures`` must be materialized, with a unique numeric ``node`` and a ``signature``. The result has one
    row per ``node`` that has a match, with the smallest node in its cluster as ``component``.
    """
    min_shared_keys = layout.keys_in_common(radius)
    if min_shared_keys < 1:
        raise ValueError(
            f"{layout} cannot guarantee a radius of {radius}; allow more errors or use shorter chunks"
        )

    # Each node has a fixed number of keys, which bounds the collected list. Buckets with the same leader are searched
    # as one group, so two similar signatures are compared once or a few times instead of once per key.
    leaders_by_bucket_size = sort_array(collect_list(struct("crowd", "leader")))[
        "leader"
    ]
    candidate_groups = array_distinct(
        F.slice("leaders", 1, greatest(size("leaders") - min_shared_keys + 1, lit(0)))
    )
    members, _ = materialize_small(
        _find_colliding_entries(signatures, layout)
        .groupBy("node")
        .agg(leaders_by_bucket_size.alias("leaders"))
        .select(
            explode(candidate_groups).alias("group"),
            "node",
            lit(layout.chunks).alias("size"),
        )
    )

    def is_within_radius(tile: RaggedArray) -> np.ndarray:
        return layout.distances(tile.values) <= radius

    return cluster_by_single_linkage(
        members,
        signatures.select("node", col("signature").alias("values")),
        is_within_radius,
    )

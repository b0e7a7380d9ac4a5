"""A log-frequency Bloom filter: approximate counts in a few bytes each, without storing the keys.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A count is quantised to a level
on a logarithmic scale, and its key is inserted once for each level up to that one. A lookup probes the levels
in ascending order until one is absent. Levels are never underestimated, and only false positives overestimate them.

A key consists of a ``context`` and a ``word``. A filter that is too large to broadcast is sharded by the
low bits of the context, so all entries for a context are in the same shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, pmod, shiftright

from coinassay.llm.blocks import GOLDEN_GAMMA, mix64, concat_ranges
from coinassay.session import materialize

SHARD_BITS = 16
SHARD_MASK = 2**SHARD_BITS - 1
# Number of 64-bit cells per slab. A shard consists of slabs, each built by a single task.
SLAB_CELLS = 2**17
# An insertion sets this many bits, all in one cell, so that a probe costs a single memory access.
BITS_PER_PROBE = 5


def _hash_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts.view(np.uint64) + mix64(words.view(np.uint64) + GOLDEN_GAMMA))


def _compute_cells_and_masks(
    keys: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + levels.view(np.uint64) * GOLDEN_GAMMA)
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    return ((hashes >> 6 * BITS_PER_PROBE) & (SLAB_CELLS - 1)).view(np.int64), masks


@dataclass(frozen=True)
class FilterLayout:
    """The quantisation base and storage layout of a filter. ``slabs`` is the number of slabs per shard."""

    base: float
    shards: int
    slabs: int

    def _lowest_counts(self) -> np.ndarray:
        """Return the minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(
                float(self.base) ** np.arange(math.ceil(math.log(2**63, self.base)) + 1)
            )
        )

    def shard_of(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts & SHARD_MASK) % self.shards

    def fill_slab(self, entries: pa.Table) -> pa.Table:
        contexts, words, counts = (
            entries[name].to_numpy() for name in ("context", "word", "count")
        )
        levels = np.searchsorted(self._lowest_counts(), counts, "right")
        slab = np.zeros(SLAB_CELLS, np.uint64)
        insertions = np.repeat(
            _hash_ngram_keys(contexts, words), levels
        ), concat_ranges(np.ones_like(levels), levels)
        np.bitwise_or.at(slab, *_compute_cells_and_masks(*insertions))
        return entries.select(["shard", "slab"])[:1].append_column(
            "cells", pa.array([slab.tobytes()])
        )

    def counts(
        self, shard: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Look up counts in a loaded shard, returning the geometric midpoint of each key's level, or 0 if absent."""
        lower_bounds = self._lowest_counts()
        keys = _hash_ngram_keys(contexts, words)
        slab_starts = ((contexts >> SHARD_BITS) ^ words) % self.slabs * SLAB_CELLS
        counts = np.zeros(len(keys))
        active_indices = np.arange(len(keys))
        for level in range(1, len(lower_bounds)):
            cells, masks = _compute_cells_and_masks(
                keys[active_indices], np.array([level])
            )
            active_indices = active_indices[
                (shard[slab_starts[active_indices] + cells] & masks) == masks
            ]
            if not len(active_indices):
                break
            counts[active_indices] = math.sqrt(
                lower_bounds[level - 1] * (lower_bounds[level] - 1)
            )
        return counts


@dataclass(frozen=True)
class CountFilter:
    shape: FilterLayout
    slabs: DataFrame

    def load(self, shard: int) -> np.ndarray:
        """Load a shard onto the driver, one partition at a time."""
        cells = np.zeros((self.shape.slabs, SLAB_CELLS), np.uint64)
        for row in self.slabs.filter(col("shard") == shard).toLocalIterator():
            cells[row.slab] = np.frombuffer(row.cells, np.uint64)
        return cells.ravel()


def build_filter(
    entries: DataFrame,
    base: float = 2.0,
    bits_per_insertion: int = 16,
    max_shard_bytes: int = 256 * 2**20,
) -> CountFilter:
    """Build a filter holding every positive ``count`` in the materialized ``entries``.

    The filter grows with the input, with each shard limited to ``max_shard_bytes``. Sixteen bits per insertion
    give a false positive rate of about 1 in 230 probes.
    """
    num_insertions = (
        entries.agg(F.sum(1 + floor(log(float(base), "count")))).first()[0] or 1
    )
    num_slabs = math.ceil(num_insertions * bits_per_insertion / (64 * SLAB_CELLS))
    num_shards = math.ceil(num_slabs / max(1, max_shard_bytes // (8 * SLAB_CELLS)))
    layout = FilterLayout(base, num_shards, math.ceil(num_slabs / num_shards))
    sharded_entries = entries.withColumns(
        {
            "shard": col("context").bitwiseAND(SHARD_MASK) % num_shards,
            "slab": pmod(
                shiftright("context", SHARD_BITS).bitwiseXOR(col("word")), layout.slabs
            ),
        }
    )
    slabs = sharded_entries.groupBy("shard", "slab").applyInArrow(
        lambda slab_entries: layout.fill_slab(slab_entries),
        "shard bigint, slab bigint, cells binary",
    )
    return CountFilter(layout, materialize(slabs)[0])

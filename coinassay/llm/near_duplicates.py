"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Identical texts are deduplicated first. Each distinct text gets a b-bit MinHash signature, and a Hamming join
finds the candidates. Only the candidates are read again, and every link is verified on their full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
)

from coinassay.llm.blocks import (
    RaggedArray,
    mix64,
    apply_text_udf,
    hash_shingles,
    hash_words,
)
from coinassay.llm.corpus import documents, pack, text_hash, unpack_columns
from coinassay.llm.hamming_join import SignatureLayout, cluster_by_hamming_distance
from coinassay.llm.linkage import cluster_by_single_linkage
from coinassay.operators.skew import HotKeys, detect_hot_keys, skew_join
from coinassay.session import materialize, materialize_small

# Maximum number of cells in one chunk of a tile's set-by-shingle membership matrix.
_SLAB_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two texts as near duplicates. Texts are split on ASCII whitespace, and A-Z is lowercased.

    A text with fewer than ``shingle_words`` words forms one shingle. ``miss_chance`` bounds the false negative rate
    of the signature comparison for pairs exactly at the threshold; the rate drops steeply at higher similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    layout: SignatureLayout = SignatureLayout()

    @property
    def radius(self) -> int:
        """The Hamming search radius. Each symbol differs with probability 1 - similarity, so distance is binomial."""
        n_symbols = self.layout.symbols
        match_prob = self.threshold
        probs = [
            math.comb(n_symbols, n)
            * (1 - match_prob) ** n
            * match_prob ** (n_symbols - n)
            for n in range(n_symbols, 0, -1)
        ]
        return sum(tail_prob > self.miss_chance for tail_prob in accumulate(probs))

    def sets(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(hash_words(texts), self.shingle_words).distinct()[0]

    def sign(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self.sets(texts)
        hashes = shingle_sets.values.astype(np.uint32)
        # The hashes are already random, so multiplying by an odd number is a sufficient MinHash permutation.
        multipliers = (
            mix64(np.arange(1, self.layout.symbols + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.column_stack(
            [
                shingle_sets.reduce(np.minimum, hashes * multiplier)
                for multiplier in multipliers
            ]
        )
        chunks = self.layout.pack(mix64(min_hashes.astype(np.uint64)))
        signatures = RaggedArray.of_sizes(
            chunks, np.full(len(shingle_sets), self.layout.chunks)
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, signatures.to_lists()], ["size", "signature"]
        )

    def links(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Flag pairs in a tile whose exact Jaccard similarity meets the threshold, via membership matrix products."""
        _, shingle_indices, shingle_counts = np.unique(
            shingle_sets.values, return_inverse=True, return_counts=True
        )
        is_shared = shingle_counts > 1
        keep_mask = is_shared[shingle_indices]
        rows = shingle_sets.rows[keep_mask]
        columns = (np.cumsum(is_shared) - 1)[shingle_indices[keep_mask]]
        intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        n_shared = int(is_shared.sum())
        chunk_width = max(1, min(n_shared, _SLAB_CELLS // len(shingle_sets)))
        for start in range(0, n_shared, chunk_width):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            membership = np.zeros((len(shingle_sets), chunk_width), np.float32)
            membership[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += (membership @ membership.T).astype(np.int64)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersections * threshold.denominator
            >= (shingle_sets.sizes[:, None] + shingle_sets.sizes - intersections)
            * threshold.numerator
        )


@dataclass(frozen=True)
class _DuplicateClusters:
    """The canonical document (``keeper``) for each duplicated or linked text ``key``, and every row's key and set size."""

    keepers: DataFrame
    size: int
    hot: HotKeys
    rows: DataFrame

    def with_keeper(self, df: DataFrame) -> DataFrame:
        return skew_join(
            df, self.keepers, ["key"], ["doc_id"], hot=self.hot, table_rows=self.size
        )


def _is_canonical() -> Column:
    return (col("key") == col("keeper.key")) & col("doc_id").eqNullSafe(
        col("keeper.doc_id")
    )


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> _DuplicateClusters:
    keyed_docs = docs.select("doc_id", text_hash().alias("key"), "text")
    signature_col = apply_text_udf(
        config.sign, "size bigint, signature array<bigint>"
    ).alias("signed")
    doc_signatures, doc_metrics = materialize(
        keyed_docs.select("doc_id", "key", signature_col).select(
            "doc_id", "key", "signed.*"
        ),
        wordless=count_if(col("size") == 0),
    )

    # Node ids are non-deterministic, but stable once materialized.
    distinct_texts, metrics = materialize_small(
        doc_signatures.filter(col("size") > 0)
        .groupBy("key", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id()),
        most_copies=F.max("copies"),
    )
    # Texts without words never count as duplicates, but they share keys and can still skew the same joins.
    hot_keys = detect_hot_keys(
        doc_signatures,
        ["key"],
        max(metrics["most_copies"] or 0, doc_metrics["wordless"]),
    )

    candidate_groups = cluster_by_hamming_distance(
        distinct_texts.select("node", "signature"), config.radius, config.layout
    )
    candidates, metrics = materialize_small(
        candidate_groups.toDF("node", "group").join(
            distinct_texts.select("node", "key", "size"), "node"
        )
    )
    shingle_sets, _ = materialize_small(
        skew_join(
            keyed_docs,
            candidates.select("key", "node"),
            ["key"],
            ["doc_id"],
            "inner",
            hot=hot_keys,
            table_rows=metrics["rows"],
        )
        .dropDuplicates(["node"])
        .select(
            "node",
            apply_text_udf(
                lambda block: config.sets(block).to_lists(), "array<bigint>"
            ).alias("values"),
        )
    )
    components = cluster_by_single_linkage(candidates, shingle_sets, config.links)

    canonical_sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    cluster_members, metrics = materialize_small(
        distinct_texts.join(components, "node", "left")
        .filter(isnotnull("component") | (col("copies") > 1))
        .select(
            "key",
            coalesce("component", "node").alias("component"),
            canonical_sort_key.alias("candidate"),
        )
    )
    canonical_docs = cluster_members.groupBy("component").agg(
        F.min("candidate").alias("keeper")
    )
    canonical_by_key = skew_join(
        cluster_members,
        canonical_docs,
        ["component"],
        ["key"],
        table_rows=metrics["rows"],
    ).select("key", "keeper")
    return _DuplicateClusters(
        canonical_by_key, metrics["rows"], hot_keys, doc_signatures
    )


def assign_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row. Other columns are ignored.

    ``component_id`` is the smallest id in the row's cluster, and ``kept`` flags that canonical document.
    Null texts and texts without words are never linked, even to identical texts. Duplicate rows get
    identical results. A row with a null id is kept only if every id in its cluster is null.
    """
    duplicates = _find_duplicates(docs, config)
    return duplicates.with_keeper(duplicates.rows).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        (isnull("keeper") | _is_canonical()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that ``assign_duplicate_clusters`` keeps, deduplicating repeated rows that contain words."""
    annotated_docs = _find_duplicates(docs, config).with_keeper(
        pack(docs, doc_id=col("doc_id"), key=text_hash())
    )
    canonical_docs = annotated_docs.filter(_is_canonical()).dropDuplicates(["key"])
    return unpack_columns(
        annotated_docs.filter(isnull("keeper")).unionByName(canonical_docs)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster at a similarity threshold of 0.85 and flag the one to keep."""
    return assign_duplicate_clusters(
        documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )

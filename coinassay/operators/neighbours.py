"""Approximate nearest neighbours by cosine similarity, with a fixed number of comparisons per point and round.

Each round builds a few random projection trees and compares the points within fixed-size leaves.
From the second round on, each point's neighbours are also compared with each other (NN-Descent); see Dong et al.,
"Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011).

The stopping criterion uses an exact search on a validation sample: the search ends once the sample's mean
neighbour similarity is within tolerance of the exact result.
"""

from __future__ import annotations

import itertools
import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    desc,
    from_json,
    lit,
    struct,
    when,
    xxhash64,
)

from coinassay.operators.ranking import get_top_n_per_group
from coinassay.operators.skew import skew_join
from coinassay.session import materialize, drop_materialized

log = logging.getLogger(__name__)

# Only this sample is collected to the driver and sent to every task.
VALIDATION_SAMPLE_SIZE = 256
TREES_PER_ROUND = 4
LEAF_POINTS = 256
# Candidates kept per point during the search, as a multiple of the requested neighbour count.
SEARCH_BREADTH = 3
# Maximum number of similarity matrix entries that a task holds in memory at once.
BLOCK_ENTRIES = 2_000_000
_CODE_BITS = 62

_MATCH_SCHEMA = "id string, neighbour string, similarity double"

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores along the last axis, in no particular order."""
    return np.argpartition(-scores, min(count, scores.shape[-1]) - 1, axis=-1)[
        ..., :count
    ]


def _find_group_matches(
    points: pa.Table, groups: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each point's top matches per group. Each row of ``groups`` holds indices into ``points``, padded with -1."""
    vectors = _to_matrix(points)
    id_hashes = points["salt"].to_numpy()
    for block in np.array_split(
        groups, 1 + groups.size * groups.shape[1] // BLOCK_ENTRIES
    ):
        scores = vectors[block] @ vectors[block].swapaxes(1, 2)
        is_masked = (
            (id_hashes[block][:, :, None] == id_hashes[block][:, None])
            | (block < 0)[:, :, None]
            | (block < 0)[:, None]
        )
        top_indices = _top_k_indices(np.where(is_masked, -np.inf, scores), count)
        group_idx, point_idx, match_idx = np.nonzero(
            ~np.take_along_axis(is_masked, top_indices, axis=2)
        )
        neighbour_idx = top_indices[group_idx, point_idx, match_idx]
        ids = [
            points["id"].take(block[group_idx, idx])
            for idx in (point_idx, neighbour_idx)
        ]
        yield from pa.table(
            [*ids, scores[group_idx, point_idx, neighbour_idx]],
            ["id", "neighbour", "similarity"],
        ).to_batches()


def _find_leaf_matches(
    points: DataFrame, fallback_points: pa.Table, seed: int, count: int
) -> DataFrame:
    """Sort points by each tree's hyperplane hash and match within fixed-size leaves, regardless of point density.

    ``fallback_points`` are added to every leaf, so even the smallest has enough candidates.
    """
    planes = np.random.default_rng(seed).normal(
        size=(TREES_PER_ROUND, _to_matrix(fallback_points).shape[1], _CODE_BITS)
    )

    def hash_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, tree_planes in enumerate(planes):
                hash_codes = (_to_matrix(batch) @ tree_planes > 0) @ 2 ** np.arange(
                    _CODE_BITS
                )
                yield pa.record_batch(
                    [*batch.columns, np.full(len(batch), tree), hash_codes],
                    [*columns, "tree", "sides"],
                )

    def search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tree in (
            (batch, tree) for batch in batches for tree in batch["tree"].unique()
        ):
            tree_points = (
                pa.table(batch.filter(pc.equal(batch["tree"], tree)))
                .select(columns)
                .cast(fallback_points.schema)
            )
            indices = np.pad(
                len(fallback_points) + np.arange(len(tree_points)),
                (0, -len(tree_points) % LEAF_POINTS),
                constant_values=-1,
            )
            leaves = indices.reshape(-1, LEAF_POINTS)
            groups = np.hstack(
                [leaves, np.tile(np.arange(len(fallback_points)), (len(leaves), 1))]
            )
            yield from _find_group_matches(
                pa.concat_tables([fallback_points, tree_points]), groups, count
            )

    columns = points.columns
    hashed = points.mapInArrow(
        hash_points,
        "id string, vector array<double>, salt bigint, tree bigint, sides bigint",
    )
    return hashed.orderBy(
        "tree", "sides", xxhash64("salt", "tree", lit(seed))
    ).mapInArrow(search_leaves, _MATCH_SCHEMA)


def _expand_neighbours(
    graph: DataFrame, points: DataFrame, size: int, count: int
) -> DataFrame:
    """Run the NN-Descent local join: compare each point's neighbours and top reverse neighbours pairwise."""

    def search_neighbourhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for neighbourhoods in (batch["circle"] for batch in batches):
            sizes = pc.list_value_length(neighbourhoods).to_numpy()[:, None]
            offsets = np.arange(sizes.max())
            groups = np.where(offsets < sizes, sizes.cumsum(0) - sizes + offsets, -1)
            yield from _find_group_matches(
                pa.Table.from_struct_array(neighbourhoods.flatten()), groups, count
            )

    reverse_neighbours = get_top_n_per_group(
        graph, SEARCH_BREADTH * count, [desc("similarity"), "id"], ["neighbour"]
    )
    edges = (
        reverse_neighbours.select("id", "neighbour")
        .union(graph.select("neighbour", "id"))
        .toDF("id", "centre")
        .distinct()
    )
    members = skew_join(edges, points, ["id"], ["centre"], "inner", table_rows=size)
    neighbourhoods = members.groupBy("centre").agg(
        collect_list(struct(*points.columns)).alias("circle")
    )
    return neighbourhoods.mapInArrow(search_neighbourhoods, _MATCH_SCHEMA)


def _compute_exact_mean_similarity(
    points: DataFrame, sample: pa.Table, count: int
) -> float:
    """Compute the mean similarity between the ``sample`` points and their exact nearest neighbours."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((len(sample), 0))
        for batch in batches:
            is_self_match = (
                sample["salt"].to_numpy()[:, None] == batch["salt"].to_numpy()
            )
            scores = np.hstack(
                [
                    top_scores,
                    np.where(
                        is_self_match, -np.inf, _to_matrix(sample) @ _to_matrix(batch).T
                    ),
                ]
            )
            top_scores = np.take_along_axis(
                scores, _top_k_indices(scores, count), axis=1
            )
        yield pa.record_batch(
            {
                "point": np.nonzero(top_scores > -np.inf)[0].copy(),
                "similarity": top_scores[top_scores > -np.inf],
            }
        )

    scores_df = points.mapInArrow(search_partition, "point bigint, similarity double")
    return (
        get_top_n_per_group(scores_df, count, [desc("similarity")], ["point"])
        .agg(avg("similarity"))
        .first()[0]
    )


def _sample_points(points: DataFrame, size: int, count: int) -> pa.Table:
    """Sample ``count`` of the ``size`` points by ID hash, prefiltering to avoid fetching ``count`` rows per task."""
    normalized_hash = col("salt") / 2.0**64 + 0.5
    return (
        points.filter(normalized_hash <= (2 * count + 100) / size)
        .orderBy(normalized_hash, "id")
        .limit(count)
        .toArrow()
    )


def find_nearest_neighbours(
    points: DataFrame, count: int, tolerance: float
) -> DataFrame:
    """Find ``count`` approximate neighbours per point, ranked by ``position``, with their exact cosine similarity.

    Each point needs a string ``id`` and a unit ``vector``. The mean similarity is within roughly
    ``tolerance``, which must be positive, of that of the exact nearest neighbours.
    """
    points, point_stats = materialize(
        points.select("id", "vector", xxhash64("id").alias("salt"))
    )
    if point_stats["rows"] < 2:
        return points.limit(0).selectExpr(
            "id", "id AS neighbour", "1D AS similarity", "1 AS position"
        )
    sample = _sample_points(
        points, point_stats["rows"], max(VALIDATION_SAMPLE_SIZE, count + 1)
    )
    exact_mean = _compute_exact_mean_similarity(points, sample, count)
    in_sample = array_contains(
        from_json(lit(str(sample["salt"].to_pylist())), "array<bigint>"), xxhash64("id")
    )
    approx_mean = avg(when(in_sample & (col("position") <= count), col("similarity")))

    graph = None
    for round_num in itertools.count(1):
        prev_graph = graph
        matches = _find_leaf_matches(
            points, sample.slice(0, count + 1), round_num, SEARCH_BREADTH * count
        )
        if prev_graph is not None:
            matches = matches.union(prev_graph.drop("position"))
            matches = matches.union(
                _expand_neighbours(prev_graph, points, point_stats["rows"], count)
            )
        pairs = matches.groupBy("id", "neighbour").agg(
            F.round(F.max("similarity"), 12).alias("similarity")
        )
        nearest = get_top_n_per_group(
            pairs, SEARCH_BREADTH * count, [desc("similarity"), "neighbour"], ["id"]
        )
        graph, graph_stats = materialize(nearest, reached=approx_mean)
        if prev_graph is not None:
            drop_materialized(prev_graph)
        log.info(
            "Round %d leaves the neighbours %.4f short of the exact ones",
            round_num,
            exact_mean - graph_stats["reached"],
        )
        if not exact_mean - graph_stats["reached"] > tolerance:
            return graph.filter(col("position") <= count)

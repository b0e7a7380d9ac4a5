"""Connected components of a graph, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically, rather than linearly, with the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    greatest,
    least,
    when,
    xxhash64,
)

from coinassay.operators.skew import skew_join
from coinassay.session import materialize_small, drop_materialized


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges,
        _find_min_neighbours(edges, "low"),
        ["low"],
        ["high"],
        table_rows=edge_count,
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(
        edges,
        _find_min_neighbours(edges, "high"),
        ["high"],
        ["low"],
        table_rows=edge_count,
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("smallest").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    The output excludes each component's minimum node, as well as nodes with no edge to another node.
    """
    endpoint_cols = edges.columns
    ordered = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    fingerprint = bit_xor(xxhash64("high", "low"))
    edges, stats = materialize_small(
        ordered.filter(col("high") != col("low")).distinct(), fingerprint=fingerprint
    )
    prev_stats = None
    while stats["rows"] and stats != prev_stats:
        prev_edges = edges
        prev_stats = stats
        edge_count = stats["rows"]
        next_edges = _small_star(_large_star(prev_edges, edge_count), edge_count)
        edges, stats = materialize_small(next_edges.distinct(), fingerprint=fingerprint)
        drop_materialized(prev_edges)
    return edges.toDF("node", "component")

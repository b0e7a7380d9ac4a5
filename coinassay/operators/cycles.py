"""Positive-weight cycle detection across many directed graphs, using a join-based Bellman-Ford search.

There can be exponentially many positive cycles, nearly all of them lower-weight variants sharing a few edges.
The following rules fully determine which cycles are returned:

* A cycle starts at its *origin*, its highest-ranked node. Nodes are ranked by out-degree, then by name.
* A *best path* is any single edge from an origin to a lower-ranked node. The maximum-weight path to a lower-ranked
  node that extends a best path by one edge also qualifies, if it outweighs every shorter best path to that node.
* A positive cycle is returned if it has at most three edges, or if all but its last two edges form a best path.

So every positive triangle is returned, cycle length is unbounded, and any graph with a positive cycle yields one.
Since paths only visit nodes ranked below the origin, a hub fans out once per higher-ranked hub, not per neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    array_position,
    col,
    concat,
    lit,
    size,
    struct,
)

from coinassay.operators.frames import union_all
from coinassay.operators.skew import detect_hot_keys, skew_join
from coinassay.session import materialize, drop_materialized

# Gains below this threshold are floating-point noise.
MIN_GAIN = 1e-9


def _with_node_degrees(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized edges, with each endpoint as a (``degree``, ``name``) struct, and the edge count."""
    base_edges, stats = materialize(
        edges.select("graph", "node", "target", "label", "weight")
    )
    degrees = base_edges.groupBy("graph", "node").count()
    joined = base_edges
    for endpoint in ("node", "target"):
        endpoint_degrees = degrees.toDF("graph", endpoint, "degree")
        joined = skew_join(
            joined,
            endpoint_degrees,
            ["graph", endpoint],
            ["label"],
            "inner",
            table_rows=stats["rows"],
        )
        joined = joined.withColumn(
            endpoint, struct("degree", col(endpoint).alias("name"))
        ).drop("degree")
    edges_with_degrees, stats = materialize(joined)
    drop_materialized(base_edges)
    return edges_with_degrees, stats["rows"]


def _select_best_paths(paths: DataFrame, length: int) -> DataFrame:
    best = F.max(
        struct("gain", (-size("labels")).alias("brevity"), "labels", "nodes")
    ).alias("best")
    best_paths = (
        paths.groupBy("graph", "origin", "node")
        .agg(best)
        .select("graph", "origin", "node", "best.*")
    )
    return best_paths.filter(col("brevity") == -length)


def find_positive_cycles(edges: DataFrame) -> DataFrame:
    """Find cycles with a positive ``gain``, rotating their ``nodes`` and edge ``labels`` to start at the smallest node.

    Each edge has a numeric ``graph`` ID, a source ``node``, a ``target``, a ``label`` and a finite
    ``weight``. Nodes and labels are strings. The search runs one iteration per edge of the longest path.
    """
    edges, edge_count = _with_node_degrees(edges)
    hot_keys = detect_hot_keys(edges, ["graph", "node"], edge_count)
    target = col("target")
    gain = col("gain") + col("weight")
    labels = array_append("labels", col("label"))

    def extend_paths(candidates: DataFrame) -> DataFrame:
        valid_df = candidates.filter(
            (target < col("origin")) & ~array_contains("nodes", target["name"])
        )
        paths = valid_df.select(
            "graph",
            "origin",
            target,
            gain,
            labels,
            array_append("nodes", target["name"]),
        )
        return paths.toDF("graph", "origin", "node", "gain", "labels", "nodes")

    empty_labels = array().cast("array<string>")
    initial_cols = {
        "origin": col("node"),
        "gain": lit(0.0),
        "labels": empty_labels,
        "nodes": array("node.name"),
    }
    frontier, stats = materialize(extend_paths(edges.withColumns(initial_cols)))
    frontiers = [frontier]
    while stats["rows"]:
        best_paths = _select_best_paths(union_all(frontiers), len(frontiers))
        candidates = skew_join(
            edges,
            best_paths,
            ["graph", "node"],
            ["label"],
            "inner",
            hot=hot_keys,
            table_rows=stats["rows"],
        )
        frontier, stats = materialize(extend_paths(candidates))
        frontiers.append(frontier)

    closed_paths = union_all(frontiers).join(
        edges.withColumnRenamed("target", "origin"), ["graph", "node", "origin"]
    )
    cycles = closed_paths.withColumns({"gain": gain, "labels": labels}).filter(
        col("gain") > MIN_GAIN
    )
    start_pos = array_position("nodes", array_min("nodes")).cast("int")
    rotated = [
        F.slice(concat(name, name), start_pos, size(name)).alias(name)
        for name in ("nodes", "labels")
    ]
    return cycles.select("graph", *rotated, "gain")

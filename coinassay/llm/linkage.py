"""Single-linkage clustering of candidate groups, without materializing pairs or loading a large group into one task.

Each task compares one tile of bounded size and emits only its connected components. A small group is a single
tile. A large group is split into blocks, each of which is first compared with itself and with the group's hub
(its smallest node). Nodes connected to the hub share a cluster and need no further comparison with each other, so
a large set of near duplicates takes linear time. Only the unresolved nodes are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from coinassay.llm.blocks import RaggedArray, release_unused_memory
from coinassay.operators import skew
from coinassay.operators.components import connected_components
from coinassay.operators.skew import skew_join
from coinassay.session import materialize_small

# Target nodes per block, or fewer if their total value count exceeds BLOCK_VALUES. A tile is two blocks.
BLOCK_NODES = 256
BLOCK_VALUES = 2**19

# Maps the values of a tile's nodes to their symmetric adjacency matrix.
LinkPredicate = Callable[[RaggedArray], np.ndarray]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    np.fill_diagonal(adjacency, True)
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(roots)).min(1), roots
    ):
        roots = min_roots[min_roots]
    return roots


def _find_roots_by_tile(
    members: DataFrame,
    count: int,
    node_values: DataFrame,
    tile_ids: Column,
    link_predicate: LinkPredicate,
) -> DataFrame:
    """Replicate each member to its ``tile_ids`` and return the smallest node connected to it in each tile as ``root``.

    ``count`` is an upper bound on the members. If small, they are broadcast to the much wider ``node_values``.
    """

    def find_tile_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        roots = _find_component_roots(
            link_predicate(RaggedArray.of_lists(tile["values"]))
        )
        if tile["load"].to_numpy().sum() > 1 / 4:
            release_unused_memory()
        return tile.select(["group", "node", "load"]).append_column(
            "root", tile["node"].take(roots)
        )

    members = broadcast(members) if count <= skew.BROADCAST_ROWS else members
    tiled_members = members.join(node_values, "node").select(
        "group", explode(tile_ids).alias("tile"), "node", "load", "values"
    )
    return tiled_members.groupBy("group", "tile").applyInArrow(
        find_tile_roots, "group bigint, node bigint, load double, root bigint"
    )


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("node"), col(blocks))


def _link_unresolved_members(
    members: DataFrame,
    count: int,
    node_values: DataFrame,
    link_predicate: LinkPredicate,
) -> DataFrame:
    """Compare each block of unresolved (``loose``) members with every later block. Resolved blocks come last."""
    block_aggs = [
        ceil(F.sum(when(col("loose") == is_unresolved, col("load"))))
        for is_unresolved in (True, False)
    ]
    block_counts = members.groupBy("group").agg(
        block_aggs[0].alias("loose_blocks"), block_aggs[1].alias("settled_blocks")
    )
    unresolved_groups, metrics = materialize_small(block_counts.dropna())
    block_id = when(col("loose"), _block_id("loose_blocks")).otherwise(
        col("loose_blocks") + _block_id("settled_blocks")
    )
    n_blocks = col("loose_blocks") + col("settled_blocks")
    other_ids = sequence(
        lit(0), when(col("loose"), n_blocks).otherwise(col("loose_blocks")) - 1
    )
    tile_ids = transform(
        array_remove(other_ids, block_id),
        lambda other_id: least(block_id, other_id) * n_blocks
        + greatest(block_id, other_id),
    )
    members_to_compare = skew_join(
        members,
        unresolved_groups,
        ["group"],
        ["node"],
        "inner",
        table_rows=metrics["rows"],
    )
    return _find_roots_by_tile(
        members_to_compare, count, node_values, tile_ids, link_predicate
    )


def cluster_by_single_linkage(
    members: DataFrame, node_values: DataFrame, link_predicate: LinkPredicate
) -> DataFrame:
    """Return the connected components formed by all links between nodes that share a group.

    ``members`` has one row per ``group`` and ``node``, with the ``size`` of the node's ``values`` in
    ``node_values``. Both are read several times, so they should be materialized. The result has one row per linked
    ``node``, with the smallest node of its cluster as ``component``.
    """
    load = least(greatest(col("size") / BLOCK_VALUES, lit(1 / BLOCK_NODES)), lit(1.0))
    members, n_members = (
        members.select("group", "node", load.alias("load")),
        members.count(),
    )
    groups = members.groupBy("group").agg(
        F.min("node").alias("hub"), ceil(F.sum("load")).alias("blocks")
    )
    large_groups, metrics = materialize_small(groups.filter(col("blocks") > 2))

    if metrics["rows"]:
        annotated_members = skew_join(
            members, large_groups, ["group"], ["node"], table_rows=metrics["rows"]
        ).fillna({"blocks": 1})
        all_block_ids = sequence(lit(0), col("blocks") - 1)
        tile_ids = when(col("node") == col("hub"), all_block_ids).otherwise(
            array(_block_id("blocks"))
        )
        edges, _ = materialize_small(
            _find_roots_by_tile(
                annotated_members, n_members, node_values, tile_ids, link_predicate
            ).distinct()
        )
        large_group_members = skew_join(
            edges,
            large_groups,
            ["group"],
            ["node"],
            "inner",
            table_rows=metrics["rows"],
        )
        large_group_members = large_group_members.withColumn(
            "loose", col("root") != col("hub")
        )
        edges = edges.union(
            _link_unresolved_members(
                large_group_members, n_members, node_values, link_predicate
            )
        )
    else:
        edges = _find_roots_by_tile(
            members, n_members, node_values, array(lit(0)), link_predicate
        )

    non_root_nodes = connected_components(edges.select("node", "root"))
    return non_root_nodes.union(
        non_root_nodes.select(col("component").alias("node"), "component").distinct()
    )

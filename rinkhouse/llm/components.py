"""Connected components of a distributed graph using randomized contraction.

Each iteration ranks nodes by a freshly seeded hash and merges every node into the minimum-rank
node of its neighborhood. In expectation this removes a constant fraction of the nodes for any
graph, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    xxhash64,
)

from rinkhouse.llm.columns import make_struct
from rinkhouse.operators.joins import join_lookup
from rinkhouse.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``node, other``.

    Each component is identified by the id of one of its nodes.
    """
    merge_maps = []
    for seed in count():
        merge_maps.append(
            materialize(_select_min_rank_neighbours(edges, seed), "merges")
        )
        relabeled_edges = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "node", merge_maps[-1], edges),
            "other",
            merge_maps[-1],
            edges,
        )
        edges = materialize(relabeled_edges.filter("node != other").distinct(), "edges")
        if edges.isEmpty():
            break
    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        components = materialize(
            _relabel_merged_nodes(merge_map, "component", components, merge_map),
            "components",
        )
    return components


def _select_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        make_struct(rank=xxhash64(node_col, lit(seed)), end=col(node_col))
        for node_col in edges.columns
    )
    return (
        edges.select(
            explode(array(edges.columns)).alias("node"),
            least(*ranked_endpoints).alias("top"),
        )
        .groupBy("node")
        .agg(min_by("top.end", "top.rank").alias("component"))
    )


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, merge_map: DataFrame, skew_reference_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into."""
    joined_df = join_lookup(
        df, merge_map.toDF(node_col, "merged"), node_col, "left", skew_reference_df
    )
    return joined_df.withColumn(node_col, coalesce("merged", node_col)).select(
        df.columns
    )

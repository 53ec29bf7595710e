"""Iterative graph algorithms built on joins. Materializing intermediate state truncates lineage."""

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import union_all
from rinkhouse.sources.folders import materialize

STEPS_PER_CHECK = 6
EXTRAPOLATIONS = 6
"""Maximum extrapolations. They roughly halve the iteration count; after this limit, only plain
iterations run, since those cannot stall."""

_RANK_HISTORY_COLUMNS = ("rank", "rank_before_1", "rank_before_2", "rank_before_3")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each ``node``'s PageRank as ``rank`` from ``source, target, weight`` edges.

    Ranks sum to 1. Dangling nodes distribute their rank across all nodes. That only rescales the
    solution of ``y = 1 + damping * inflow(y)``, so this equation is solved iteratively and the
    result is normalized at the end. If an iteration changes every rank by between ``min_delta`` and
    ``max_delta``, the relative error of each normalized rank is at most
    ``(max_delta - min_delta) / (1 - max_delta)``. Iteration stops once that is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and less than 1.")
    transitions = materialize(_build_transition_weights(edges, damping), "links")
    ranks = transitions.select("node").distinct().withColumn("rank", lit(1.0))
    deltas = [
        col(newer) - col(older) for newer, older in pairwise(_RANK_HISTORY_COLUMNS)
    ]
    inner_products = array(
        *(array(*(F.sum(left * right) for right in deltas)) for left in deltas)
    )
    for check_number in count(1):
        for _ in range(STEPS_PER_CHECK):
            ranks = _step(transitions, ranks)
        ranks = materialize(ranks, "ranks")
        min_delta, max_delta, total_rank, gram_matrix = ranks.agg(
            F.min(deltas[0]), F.max(deltas[0]), F.sum("rank"), inner_products
        ).first()
        if total_rank is None or max_delta - min_delta <= tolerance * (1 - max_delta):
            return ranks.select("node", (col("rank") / (total_rank or 1)).alias("rank"))
        if check_number <= EXTRAPOLATIONS:
            ranks = _extrapolate_ranks(ranks, np.array(gram_matrix))


def compute_shortest_distances(
    memberships: DataFrame,
    node_column: str,
    group_columns: Sequence[str],
    origin: Column,
) -> DataFrame:
    """Compute the shortest ``distance`` to every node reachable from the literal ``origin``.

    Two nodes are adjacent if they share a group, identified by ``group_columns``. The breadth-first
    search alternates between nodes and groups, which avoids generating all node pairs in a group.
    Each level reads only unvisited groups.
    """
    frontier = materialize(
        memberships.filter(col(node_column) == origin).select(node_column).distinct(),
        "frontier",
    )
    levels, unvisited = [], memberships
    for distance in count():
        levels.append(frontier.withColumn("distance", lit(distance)))
        if frontier.isEmpty():
            return union_all(levels)
        frontier_groups = (
            join_lookup(unvisited, frontier, node_column, "left_semi")
            .select(*group_columns)
            .distinct()
        )
        visited_groups = frontier_groups.withColumn("visited", lit(True))
        flagged = materialize(
            join_lookup(unvisited, visited_groups, list(group_columns), "left"),
            "groups",
        )
        reached_nodes = flagged.filter("visited").select(node_column).distinct()
        frontier = materialize(
            reached_nodes.join(frontier, node_column, "left_anti"), "frontier"
        )
        unvisited = flagged.filter(isnull("visited")).drop("visited")


def _step(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Run one PageRank iteration, shifting previous ranks back by one history column."""
    is_self_loop = col("source") == col("node")
    history_columns = (
        F.max(when(is_self_loop, col(newer))).alias(older)
        for newer, older in zip(ranks.columns[1:], _RANK_HISTORY_COLUMNS[1:])
    )
    # Ranks are already partitioned by node, so a sort-merge join needs one shuffle per iteration.
    return (
        transitions.join(
            ranks.withColumnRenamed("node", "source").hint("merge"), "source"
        )
        .groupBy("node")
        .agg((1 + F.sum(col("share") * col("rank"))).alias("rank"), *history_columns)
    )


def _extrapolate_ranks(ranks: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """Combine recent ranks with weights that minimize the residual, given the deltas' Gram matrix."""
    ridge = 1e-12 * np.trace(gram_matrix) * np.eye(len(gram_matrix))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    normalized_weights = (weights / weights.sum()).tolist()
    extrapolated_rank = sum(
        weight * col(name)
        for weight, name in zip(normalized_weights, _RANK_HISTORY_COLUMNS)
    )
    return ranks.select("node", extrapolated_rank.alias("rank"))


def _build_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped ``share`` of each source's rank that flows to each node.

    Every node also gets a zero-weight self-loop, which keeps it in each iteration's output and
    makes its previous rank available to that iteration.
    """
    outgoing_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = edges.join(outgoing_weights, "source").select(
        "source",
        col("target").alias("node"),
        (damping * col("weight") / col("total")).alias("share"),
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return transitions.unionByName(
        nodes.withColumns({"source": col("node"), "share": lit(0.0)})
    )

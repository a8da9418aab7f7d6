"""Algorithms on undirected graphs, given as edge lists with columns ``one`` and ``other``.

Every step is an aggregation or a join, so a node's adjacency list is never collected. Intermediate
results are written to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import fits_broadcast, lookup
from tillbook.workspace import make_alternating_materializer, materialize

_ITERATIONS_PER_PLAN = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""

    def directed_edge(src_col: str, dst_col: str):
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))

    both_directions = F.array(
        directed_edge("one", "other"), directed_edge("other", "one")
    )
    return edges.select(F.inline(both_directions), *edges.drop("one", "other").columns)


def weighted_pagerank(
    edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and weighted PageRank ``score``.

    Scores sum to 1. ``edges`` must list each pair once, with a positive ``weight``.
    """
    directed_edges = symmetrize_edges(materialize(edges, "links"))
    nodes = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes, "nodes")
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = lookup(directed_edges, nodes, ["node"]).select(
        "node", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
    )
    transitions = materialize(transitions, "flows")

    # Scores have as many rows as the node table, whose size is known. If they can be broadcast, the
    # edges are never shuffled and several iterations fit in one query plan.
    can_broadcast = fits_broadcast(nodes)
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    checkpoint = make_alternating_materializer(edges.sparkSession, "scores")
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            F.broadcast(scores) if can_broadcast else scores, "node"
        )
        scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(
            score.alias("score")
        )
        if not can_broadcast or iteration % _ITERATIONS_PER_PLAN == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node").select("node", "neighbours", "score")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root, the ``lowest`` node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each pass halves a chain, so long chains also converge quickly.
    """
    oriented_edges = input_edges.filter(F.col("one") != F.col("other")).select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    checkpoint = make_alternating_materializer(input_edges.sparkSession, "edges")
    edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(edges).distinct())
        edges = checkpoint(_small_star(edges).distinct())
    return edges.toDF("node", "lowest")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's lowest neighbour, if it is lower."""
    joined_df = lookup(
        edges, _lowest_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    is_lowest = F.col("low") == F.col("lowest")
    return lookup(edges, _lowest_neighbours(edges), ["high"]).select(
        F.when(is_lowest, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("lowest").alias("low"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    by_node = symmetrize_edges(edges.toDF("one", "other")).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()

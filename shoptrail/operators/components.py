"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: long, a != b) so that connected nodes share a label.

    Every round each node moves to the neighbour (or itself) that comes first in an order drawn
    anew, and the edges are rewritten between the places reached. That removes a fixed share of
    the nodes per round on average, whatever the graph looks like, until no edge is left. Nothing
    is gathered by node, so a node with very many neighbours needs no special care. Returns node
    and label, one row per node that has an edge.
    """
    edges = checkpointed(edges.select("a", "b").distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(moves))
        both = edges.union(edges.select("b", "a"))
        move = checkpointed(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.struct(F.xxhash64("b", turn).alias("turn"), "b")).alias("near"))
            .select(
                "node",
                F.least("near", F.struct(F.xxhash64("node", turn).alias("turn"), F.col("node").alias("b")))
                .getField("b")
                .alias("to"),
            )
        )
        moves.append(move)
        edges = checkpointed(
            edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
            .where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = moves[0].select("node", F.col("to").alias("label"))
    for move in moves[1:]:
        step = move.select(F.col("node").alias("label"), "to")
        labels = labels.join(step, "label", "left").select(
            "node", F.coalesce("to", "label").alias("label")
        )
    return labels

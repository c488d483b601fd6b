"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_folder


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back, so that later steps don't redo it."""
    folder = new_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _to_the_end(steps: DataFrame) -> DataFrame:
    """``steps`` (node, component), each component replaced by where further steps lead from it."""
    while True:
        onward = steps.where("node <> component").select(F.col("node").alias("component"), F.col("component").alias("next"))
        if not steps.join(onward, "component", "left_semi").head(1):
            return steps
        further = steps.join(onward, "component", "left")
        steps = _stored(further.select("node", F.coalesce("next", "component").alias("component")), "joins")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has two long columns, ``a`` and ``b``; only nodes in an edge come
    back. Each round lets every node join its smallest neighbour, follows such
    steps to their end by doubling their length, and moves the edges
    accordingly, until no edge is left between different nodes. So a chain of n
    links takes about log n steps. A node with very many edges is no matter:
    minima are taken before the shuffle.
    """
    edges = _stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while edges.head(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
        joins = _to_the_end(_stored(joins.select("node", F.least("node", "smallest").alias("component")), "joins"))
        if labels is None:
            labels = joins
        else:
            step = joins.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = labels.join(step, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
            labels = _stored(labels, "labels")
        of_a = joins.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        of_b = joins.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        moved = edges.join(of_a, "a").join(of_b, "b").where("new_a <> new_b")
        moved = moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = _stored(moved.distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels

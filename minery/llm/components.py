"""Connected components of an edge table that no single machine could hold.

Alternating star contraction: in turn, every node hands its larger neighbours,
then its smaller ones, to the smallest node it knows. Edges never increase, and
after a few rounds every component is a star around its smallest node.

A hub with a large share of all edges is never gathered: minima are partial
aggregates, and each join meets the edges with one row per node, both written
tables, so adaptive execution can split the hub's edges over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minery.llm.tables import materialize


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to the smallest node it reaches.

    Returns ``node`` and ``component``. Self-loops, repeated edges and edges with
    a null end are ignored, so a node with no other edge has no row.
    """
    stars = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _digest(stars)
    for _ in range(max_rounds if state[0] else 0):
        stars = _link_smaller(_link_larger(stars))
        before, state = state, _digest(stars)
        if state == before:
            break
    else:
        if state[0]:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free sum over the edges, equal only if nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour (or itself)."""
    lowest = materialize(
        edges.select(F.col("a").alias("hub"), F.col("b").alias("low"))
        .unionByName(edges.select(F.col("b").alias("hub"), F.col("b").alias("low")))
        .groupBy("hub").agg(F.min("low").alias("low")), "lowest")
    return materialize(edges.join(lowest, F.col("b") == F.col("hub")).select("a", F.col("low").alias("b")).distinct(),
                       "edges")


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = materialize(edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")), "lowest")
    moved = edges.join(lowest, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return materialize(moved.where(F.col("a") != F.col("b"))
                       .unionByName(lowest.select(F.col("hub").alias("a"), F.col("low").alias("b"))).distinct(),
                       "edges")

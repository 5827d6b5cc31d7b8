"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.session import prepare_checkpoints


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` holds undirected links between the columns ``a`` and ``b`` (one
    orderable type). Returns ``node`` and ``component``, one row per node that
    has a link to another node; links with a null end and links of a node to
    itself say nothing and are ignored.

    Rounds of large-star and small-star steps rewrite the links until every node
    points at the smallest one of its component. The number of links never
    grows, and a round shuffles each link a fixed number of times. The links are
    checkpointed after each round, so a lost executor costs one round at most.
    """
    prepare_checkpoints(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint())
    before, now = None, _state(edges)
    while now != before:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, now = now, _state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def group_for_join(df: DataFrame, key: str):
    """Group by ``key`` so that a later join on it can split a hot key.

    Adaptive execution splits a hot key only where both sides of the join are
    shuffled for it. The hash as a second grouping column leaves the groups as
    they are and makes Spark shuffle the small grouped side once more.
    """
    return df.groupBy(key, F.hash(key).alias("_spread"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the higher end of each edge to the smallest neighbour of its lower end."""
    both = edges.select(F.col("low").alias("hub"), F.col("low").alias("near")).unionByName(
        edges.select(F.col("node").alias("hub"), F.col("low").alias("near")))
    least = group_for_join(both, "hub").agg(F.min("near").alias("least")).drop("_spread")
    return edges.join(least, edges["low"] == least["hub"]).select("node", F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the smallest of them."""
    least = group_for_join(edges, "node").agg(F.min("low").alias("least")).drop("_spread")
    moved = (edges.join(least, "node").where("low != least")
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()

"""Connected clusters, for instance of records linked by shared identifiers beyond single-key matching.

Edges shrink to stars by two alternating steps. In a *large* star, all larger neighbours of a node move to the smallest
node next to it; in a *small* star, its smaller neighbours do. Every step halves long chains, so the number of rounds grows
with the logarithm of a chain's length. A node with very many neighbours only takes part in a minimum, which is combined
before the shuffle, and in a join that adaptive execution can split. Each round ends in a reliable checkpoint in the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, freed_shuffles


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _checkpoint(df: DataFrame) -> DataFrame:
    with freed_shuffles(df.sparkSession):
        return df.checkpoint()


def connected_nodes(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``edges(a, b)``; the root is the smallest node of its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = _checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = edges.where("a <> b")
    seen = None
    while True:
        state = stars.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen, stars = state, _checkpoint(_small_star(_large_star(stars)))
    return nodes.join(stars, nodes["node"] == stars["a"], "left").select("node", F.coalesce("b", "node").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(record_id, cluster_id)`` for every record in ``edges(record_id, link)``.

    ``cluster_id`` is the smallest record id in the record's component.
    """
    first = edges.groupBy("link").agg(F.min("record_id").alias("b"))
    pairs = edges.join(first, "link").select(F.col("record_id").alias("a"), "b")
    return connected_nodes(pairs).select(F.col("node").alias("record_id"), F.col("root").alias("cluster_id"))

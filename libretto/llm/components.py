"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30)))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node by the least node that it can reach.

    Takes links ``a, b`` of long values in any order and returns ``node, component``
    for each node with a link to another one. It turns the links into stars, again
    and again until nothing changes: every node first passes its least neighbour to
    the larger neighbours, then to the smaller ones. The number of rounds grows with
    the logarithm of the longest path. Each round is checkpointed.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"),
                                                    F.col("least").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

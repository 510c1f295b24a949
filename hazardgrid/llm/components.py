"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

#: Links up to which their nodes are sent to every task, about 10 MB.
BROADCAST_LINKS = 100_000


def _sum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of the links ``a``, ``b``.

    Alternates two rewrites until nothing changes: each node's larger neighbours
    are linked to its least neighbour, then its smaller ones and itself are.
    Both keep the components, and the number of rounds grows with the logarithm of
    their size. Each round's links are written to the shared folder. Nodes of few links go to every task, so that one
    with many neighbours doesn't hold up a single task; beyond, joins merge sorted rows and nothing passes through Spark's driver.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = _sum(edges)
    while before[0]:
        how = "broadcast" if before[0] <= BROADCAST_LINKS else "merge"
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least.hint(how), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint(how), "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
        after = _sum(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Connected components of an undirected graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Component of every node that has a link to another.

    ``pairs`` has two long columns, a link in each row; self-links and nulls
    are ignored. Returns ``node`` and ``component``, the smallest node that it
    reaches. Each round replaces a node's neighbours by its smallest one; only
    minima and links move, never a node's list of neighbours, so a node with
    very many links is combined before the shuffle and split by the join.
    """
    a, b = pairs.columns
    edges = pairs.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("hi"), F.least(a, b).cast("long").alias("lo")
    )
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        before, edges = now, stored(_small_star(_large_star(edges)), "links")

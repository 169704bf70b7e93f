"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import staged


def star_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node with a link to another.

    ``edges`` has two columns of one orderable type, ``a`` and ``b``; loops,
    repeats and either direction are fine, rows with a null are left out.
    Alternates two steps until nothing moves: link a node's larger
    neighbours to its smallest one, then its smaller ones. Only minima are
    gathered per node, never neighbour lists, and a hub's links can be split
    over tasks. Returns ``node`` and ``component``.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("of"), F.least("u", "m").alias("m"))
        outer = both.join(least, F.col("u") == F.col("of")).where("v > u").select(
            F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        outer = staged(outer, "links")
        least = outer.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "of")
        inner = outer.join(least, F.col("hi") == F.col("of"))
        links = staged(inner.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                       .union(least.select("of", "m")).distinct(), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state

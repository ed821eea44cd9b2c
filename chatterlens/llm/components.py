"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.session import checkpoint


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of links ``a``, ``b``.

    Each round links every node to the smallest of its neighbours, first over larger and then
    over smaller ones, until all links lead to roots; the number of rounds grows with the
    logarithm of a component's length.  Only minima are gathered for a node, never its
    neighbours, so one with very many costs no task more than others.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = checkpoint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of a node go to its smallest one.
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        # Smaller neighbours, and the node itself, go to the smallest one.
        smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        new = checkpoint(smaller.where("a <> b").distinct())
        # Stars: no node has two links, and no root has one.
        heads = new.select(F.col("b").alias("a")).distinct()
        if new.groupBy("a").count().where("count > 1").isEmpty() and new.join(heads, "a", "left_semi").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = new

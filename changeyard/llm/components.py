"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` reaches: (node, root).

    Alternates two star contractions: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Minima are combined
    before the shuffle, so a node with very many links needs no large task, and
    the number of steps grows with the logarithm of the longest chain.  Each
    step is written to the shared folder.
    """
    edges = materialize(_distinct(links.select("a", "b")), "links")
    state = _state(edges)
    while True:
        edges = materialize(_distinct(_small_star(_large_star(edges))), "links")
        earlier, state = state, _state(edges)
        if state == earlier:
            break
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .union(edges.select(F.col("a").alias("node"), F.col("a").alias("root"))).distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    """Links with the smaller node first, each once, without loops."""
    return (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter("a < b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    larger = edges.join(least, "a")  # b is the larger neighbour of a
    return larger.select(F.col("root").alias("a"), "b").union(least.select(F.col("root").alias("a"), F.col("a").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = _distinct(edges)
    least = edges.groupBy("b").agg(F.min("a").alias("root"))
    return (edges.join(least, "b").select(F.col("root").alias("a"), F.col("a").alias("b"))
            .union(least.select(F.col("root").alias("a"), "b")))

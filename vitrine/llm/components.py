"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.lake import checkpoint_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``.  Links are rewired towards smaller nodes in rounds of two steps (each
    node hangs its larger neighbours, then its smaller ones, under the smallest) until nothing changes, which takes
    a number of rounds logarithmic in the size of the largest component.  Only minima are gathered per node, so a
    node with very many links is no burden.  Every round is written to the shared checkpoint folder.
    """
    edges = checkpoint_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        if now[0] == 0:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = checkpoint_table(
            smaller.select("a", F.col("m").alias("b"))
            .unionByName(smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(),
            "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and a checksum of them; equal states mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; the component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    node around it. This keeps components whole, never adds links, and turns them into stars
    in a number of rounds that grows with the logarithm of their length. Neighbours are never
    gathered, only their minimum is, so a node may have any number of links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                 .union(least.select("a", "least")).distinct().checkpoint())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))

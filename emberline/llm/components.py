"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; the root is its component's smallest node.

    `links` has columns a and b, in either order. Nodes are hung on their
    smallest neighbour, first those above a node and then those below it,
    until every link leads straight to a root. This takes a number of passes
    that grows with the logarithm of the longest chain, and no pass gathers a
    node's neighbours in one place.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = materialize(links.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        # Stored, so that the join can split a node that very many links lead to.
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        above = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(least.select("a", F.col("m").alias("b")).union(below).distinct())

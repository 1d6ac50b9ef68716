"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (``a``, ``b``, both long).

    Each round ties every node and its neighbours to the smallest of them, which
    at least halves the length of paths, until each tree is a star around its
    smallest node. The smallest neighbour comes from a partial aggregation, so
    that a node with very many links is never gathered in one group.
    Returns ``node``, ``component``; nodes without links do not appear.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(smaller, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("link")).select("link.*").where("a <> b").distinct()
        links = stored(tied, "links")
        roots, nodes = links.select("b").distinct(), links.select("a")
        several = links.groupBy("a").count().where("count > 1").limit(1)
        chained = roots.join(nodes, F.col("a") == F.col("b"), "left_semi").limit(1)
        if several.select("a").union(chained).isEmpty():
            break
    own = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)

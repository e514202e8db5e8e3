"""Connected components of a graph given as links between node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node each node can reach.

    ``links``: columns a and b, any direction, repeats and loops allowed.
    Returns node and root, for all nodes but the roots themselves. Every node
    points its larger neighbours, then its smaller ones, to the smallest, until
    all point straight to their root; the number of turns grows with the
    logarithm of the longest chain. Each turn keeps at most as many links as
    there were, is summed in parts for nodes with very many links, and is
    written below ``folder``, so a lost executor repeats one turn at most.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, f"{folder}/links-0"), None
    for turn in range(1, 1000):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", "m")).distinct(), f"{folder}/links-{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError("components did not settle")

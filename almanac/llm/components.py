"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.columns import stored


def _star(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Connect the neighbours of each node to the smallest of them.

    ``keep_larger`` moves only neighbours larger than the node; otherwise the node and its
    smaller neighbours are moved.  Alternating the two keeps components whole and never adds
    links, and the smallest neighbour is a partial aggregate, so a hub costs no more than its links.
    """
    both = links.union(links.select("b", "a")) if keep_larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.where("b > a") if keep_larger else both
    moved = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not keep_larger:
        moved = moved.union(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``component``, the smallest node reachable, for every ``node`` of the links (a, b).

    Each round is written to the shared folder, so plans stay short and a lost executor
    costs no earlier round.  The rounds needed grow with the logarithm of the longest chain.
    """
    summary = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    before = links.agg(*summary).first()
    for _ in range(max_rounds if before[0] else 0):
        links = stored(_star(_star(links, keep_larger=True), keep_larger=False), "links")
        after = links.agg(*summary).first()
        if after == before:
            break
        before = after
    else:
        if before[0]:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

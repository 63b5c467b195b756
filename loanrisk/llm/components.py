"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns ``node, component`` for every node that
    is linked to another one, and no row for the smallest node of a component.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The links
    end as stars around the smallest node of each component. Each round works
    on tables only, joined by shuffles so that no table passes through the driver,
    and the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    edges = scratch.keep(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = (both.join(least.hint("merge"), "a").where(b > a)
                 .select(b.alias("a"), F.col("m").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least.hint("merge"), "a")
                 .select(F.inline(F.array(F.struct(b.alias("a"), F.col("m").alias("b")),
                                          F.struct(a, F.col("m").alias("b")))))
                 .where(a != b).distinct())
        edges = scratch.keep(edges, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(a.alias("node"), b.alias("component"))
        before = state

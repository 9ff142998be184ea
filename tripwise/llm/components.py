"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for each node of ``links`` (``a``, ``b``).

    Each round hangs every node's neighbours under the smallest of them, first the
    larger ones, then the smaller ones. Chains halve from round to round, and a node
    with very many neighbours is only ever a minimum that partial sums carry.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())

    def star(pairs: DataFrame, keep_larger: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        near = pairs.join(least, "u")
        if keep_larger:
            return near.filter("v > u").selectExpr("v as a", "m as b").distinct()
        return near.selectExpr("v as a", "m as b").unionByName(least.selectExpr("u as a", "m as b")).filter("a > b").distinct()

    def trace(df: DataFrame) -> tuple:
        return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(a, b))").first())

    before = trace(edges)
    while before[0]:
        both = edges.selectExpr("a as u", "b as v").unionByName(edges.selectExpr("b as u", "a as v"))
        large = star(both, keep_larger=True)
        old, edges = edges, stored(star(large.selectExpr("a as u", "b as v"), keep_larger=False))
        discard(old)
        after = trace(edges)
        if after == before:
            break
        before = after
    roots = edges.selectExpr("a as node", "b as root")
    return roots.unionByName(edges.selectExpr("b as node", "b as root").distinct())

"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged


def _nearest(pairs: DataFrame, name: str) -> DataFrame:
    """For each ``a`` the smallest node among itself and its neighbours, as a table of its own.

    The written table lets the join that follows split the partition of a node
    with very many links.
    """
    return staged(pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), name)


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing
    changes: every node hands its larger neighbours to its smallest one, then
    its smaller ones. Chains shrink by half each time, so the number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = staged(links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_nearest(both, "nearest"), "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = staged(larger, "links")
        near = _nearest(larger, "nearest")
        smaller = larger.join(near, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(smaller.union(near.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import cut_lineage


def _least(links: DataFrame) -> DataFrame:
    """Each ``a`` with the least node among itself and its ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("root"))


def _linked_both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``), the root being
    the least node that it is linked to by any path.

    Every node first merges into its least neighbour, after which few links between different nodes
    are left; only these go on to the rounds of ``_hung_on_roots``. No node's links meet in one row.
    Links of a node to itself and null nodes are ignored; repeated links are only slower."""
    links = links.select("a", "b").where("a <> b")
    merged = cut_lineage(_least(_linked_both_ways(links)))
    for end in ("a", "b"):
        links = links.join(merged.select(F.col("a").alias(end), F.col("root").alias(f"_{end}")).hint("shuffle_hash"), end)
    roots = _hung_on_roots(cut_lineage(links.where("_a <> _b").select(
        F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct()))
    return merged.withColumnRenamed("root", "_merged").join(roots, F.col("_merged") == F.col("node"), "left").select(
        F.col("a").alias("node"), F.coalesce("root", "_merged").alias("root"))


def _hung_on_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links``, which are distinct.

    Large-star and small-star steps alternate: links are hung on the least neighbour until every
    node hangs on its root. The number of links never grows, and each round is checkpointed."""
    before = None
    while True:
        both = _linked_both_ways(links)
        large = (both.join(_least(both), "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct())
        low = _least(large)
        small = (large.join(low, "a").where(F.col("b") != F.col("root"))
                 .select(F.col("b").alias("a"), F.col("root").alias("b")))
        links = cut_lineage(small.union(low.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

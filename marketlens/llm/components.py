"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the least of the node and its neighbours.

    With ``larger_only`` that moves the neighbours above the node; otherwise the node and those below it.
    """
    near = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    moved = near.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) for every node of ``links`` (columns ``a``, ``b``).

    Links hang on ever smaller nodes until each component is a star, which takes a number of rounds that
    grows with the logarithm of its size. Each round is written out, so no plan or lineage builds up.
    """
    links = materialize(links.where("a <> b").distinct(), "links")
    before = _signature(links)
    while before[0]:
        links = materialize(_hang_on_least(_hang_on_least(links, True), False), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for all ids in the columns ``a`` and ``b``.

    Each round hangs every node's neighbours on the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left. That
    takes few rounds even for long chains.
    """
    ordered = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges, before = stored(ordered.distinct(), "components-links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()
        larger = stored(larger, "components-larger")
        least = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(least, "b").where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        edges = stored(smaller.unionByName(least.select(F.col("low").alias("a"), "b")).distinct(), "components-links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(roots)

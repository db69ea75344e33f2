"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each vertex that has a link to the smallest vertex of its component.

    ``links`` has long columns a and b; the result has vertex and root. Alternates the
    large-star and small-star steps until the links no longer change: each step points a
    vertex's neighbours at the smallest of them, first the larger neighbours, then the
    smaller ones. Every step is an aggregation and a join and never makes more links than
    it got, so a vertex linked to a third of all others only costs its own links.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        edges = _both_ways(links)
        low = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = edges.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.a", "e.b").where("a != b")
        links = stored(small.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        seen = state

"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longpanel.llm.shared import stored


def _hung_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs neighbours on the smallest one they share, which keeps components as they are.

    With ``both_ways`` each vertex moves its larger neighbours, otherwise its smaller ones and
    itself.
    """
    if both_ways:
        around = links.union(links.select("b", "a")).toDF("a", "b")
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select(F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    moved = around.join(lowest, F.col("a") == F.col("centre"))
    if both_ways:
        hung = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("centre", "low")
        )
    return hung.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Returns ``member`` and ``root``, the smallest vertex that it can reach, for linked vertices.

    ``links`` has the columns ``a`` and ``b``.  Every component becomes a star around its
    smallest vertex, in a number of rounds that grows with the logarithm of its size.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = stored(_hung_on_smallest(_hung_on_smallest(links, True), False), "links")
    stars = links.select(F.col("a").alias("member"), F.col("b").alias("root"))
    return stars.union(links.select("b", "b").distinct())

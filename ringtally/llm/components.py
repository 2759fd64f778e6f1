"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import written


def _summary(links: DataFrame) -> tuple:
    """Tells two link tables apart: their number and a sum over their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, low) for every node that reaches a smaller one; low is the smallest it reaches.

    ``links`` has rows (node, low) with low < node. Every step works on minima
    per node and on rows, never on a node's whole neighbourhood, and is written
    to the shared work root. The number of steps grows with the logarithm of the nodes.
    """
    links = written(spark, links.distinct(), "links")
    before = _summary(links)
    while before[0]:
        both = links.select("node", "low").union(links.select(F.col("low"), F.col("node"))).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
        large = both.filter("next > node").join(least, "node").select(F.col("next").alias("node"), "low")
        large = written(spark, large.distinct(), "links-large")
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node")
        links = written(spark, small.select(F.col("low").alias("node"), F.col("least").alias("low"))
                        .filter("node > low").union(least.select("node", "least")).distinct(), "links-small")
        after = _summary(links)
        if after == before:
            break
        before = after
    return links

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour, itself included, as ``low``.

    The join is a merge: a few megabytes of compressed edges can be far more in memory than one broadcast should hold.
    """
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(lowest.hint("merge"), "a")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to ``root``, the smallest node it can reach.

    Alternates two rewirings until nothing changes: each node hands its larger
    neighbours, and then its smaller ones, to its smallest neighbour.  Stars
    remain after a number of steps that grows with the logarithm of the graph.
    Every step is written to the shared folder.  Nodes without edges do not appear.
    """
    links = written(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    signature = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = _to_smallest(large)
        small = down.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(down.select("a", F.col("low").alias("b")))
        links = written(spark, small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if now == signature:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        signature = now

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import stage


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a > b), the smallest node it can
    reach: columns a and b, without the smallest nodes themselves.

    Each pass points every node to its smallest neighbour, hands that one to
    the other neighbours, and skips over nodes that point further down.  The
    number of passes grows with the logarithm of the longest chain.  Links
    stay in the shared folder between passes.
    """
    links = stage(spark, links.select("a", "b").distinct(), "links")
    state = None
    while True:
        low = stage(spark, links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        joined = links.join(low, "a")
        pairs = joined.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p")).select("p.*").where("a > b")
        below = low.select(F.col("a").alias("b"), F.col("low").alias("lower"))
        links = stage(spark, pairs.distinct().join(below, "b", "left")
                      .select("a", F.coalesce("lower", "b").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now

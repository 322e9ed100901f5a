"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.sources.tables import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that ``links`` (``a``, ``b``) name.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller ones.  The
    number of rounds grows with the logarithm of the longest chain.  Each
    round's links are a table in the shared folder.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links.write.parquet(f"{path}/0")
    step, before = 0, None
    while True:
        links = spark.read.parquet(f"{path}/{step}")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before, step = state, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a").select(F.col("other").alias("a"), F.col("least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        # Both kinds of new links come from one join, so that a round needs few shuffles: Spark's driver keeps account of each of their tasks.
        ties = F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))
        larger.join(smallest, "a").select(F.inline(ties)).where("a > b").distinct().write.parquet(f"{path}/{step}")
    found = links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component")
    return found.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

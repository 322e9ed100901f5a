"""Documents in runs of consecutive ids, each run small enough for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A run spans 2**10 ids, so it holds no more distinct documents; 2**12 runs are ordered together.
RUN_BITS, GROUP_BITS = 10, 12


def run_of(doc_id: Column | str = "doc_id") -> Column:
    """The number of the run of ids that a document belongs to; runs are in order of id."""
    return F.shiftright(doc_id, RUN_BITS)


def with_following(docs: DataFrame) -> DataFrame:
    """Every row with its ``run``, and the first document of each run once more
    as the last row (``lent``) of the run before it.

    So each run holds the document that follows each of its own.  The first
    run is lent to the last; a run that is alone needs nothing lent.
    """
    docs = docs.withColumn("run", run_of())
    heads = docs.groupBy("run").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    heads = heads.select("run", "head.doc_id", "head.text", F.shiftright("run", GROUP_BITS).alias("part"))
    parts = heads.groupBy("part").agg(F.max("run").alias("last"))
    everything = Window.partitionBy(F.lit(0)).orderBy("part")
    parts = parts.select(
        "part",
        F.coalesce(F.lag("last").over(everything), F.max("last").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"),
    )
    heads = heads.join(parts, "part").select(
        "doc_id", "text", F.coalesce(F.lag("run").over(Window.partitionBy("part").orderBy("run")), "before").alias("to"), "run"
    ).where("to != run")
    return docs.select("run", "doc_id", "text", F.lit(0).alias("lent")).unionByName(
        heads.select(F.col("to").alias("run"), "doc_id", "text", F.lit(1).alias("lent"))
    )

"""Mixing sources of documents to target weights by entropy balancing.

Each source gets a number of words to reach.  Among all rates at which its
documents can be repeated to reach it, the balanced ones are the least changed
(in relative entropy of the documents) from taking each once: an exponential
tilt by the document's words, up to the most copies allowed, with one multiplier
for each source.  So a source that must grow does so by repeating as few documents
as it can.  Newton's steps on the convex dual find the multipliers; each step sums
over all documents.  The rates are then rounded to whole copies: every document
gets the whole part, and some one copy more until the words are reached, drawn by a
seeded hash in favour of those with the larger remainders.

* A null text has no words; documents without words are taken once, or never if
  nothing is to be taken from their source, and count nothing.
* Documents without a source form a source of their own, the last one.
* The result depends on ids, sources, sizes and the seed only, so reruns agree;
  rows with equal ids may exchange their copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.sources.tables import scratch_path

#: Weights of the sources in order, repeating; words of the mix for each word there is; most copies of a document.
WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2
SEED, STEPS, PASSES = 7, 60, 4
#: Multipliers are sought up to this size, until each source's words are within this part of its target.
FARTHEST, PRECISION = 700.0, 1e-6


def word_count(text: Column | str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words each source is to give.

    The sources share the words of the mix by weight.  No target exceeds
    ``most`` times its source; what is over goes to the others by weight.
    """
    every = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    # Sources fill up in order of room for each unit of weight; the level is right where the next one isn't full.
    room = F.lit(most) * F.col("source_size") / F.col("weight")
    earlier = every.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("room", room)
    full = F.coalesce(F.sum(F.lit(most) * F.col("source_size")).over(earlier), F.lit(0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    sources = sources.withColumn("level", (F.lit(share) * F.sum("source_size").over(every) - full) / left)
    level = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every)
    target = F.least(F.coalesce(level * F.col("weight"), F.lit(float("inf"))), (F.lit(most) * F.col("source_size")).cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def rate(most: int) -> Column:
    """Copies of a document of ``size`` words, from its source's ``multiplier`` and ``mean`` words."""
    tilt = F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("mean"), F.lit(FARTHEST)))
    return F.when(F.col("target") <= 0, 0.0).when(F.col("full"), float(most)).otherwise(F.least(tilt, F.lit(float(most))))


def balance(sizes: DataFrame, sources: DataFrame, path: str, most: int = MOST) -> DataFrame:
    """Adds to ``sources`` what :func:`rate` needs: the multipliers with which
    each source's documents give its target.

    At multiplier m, documents of w words (in units of their source's mean) give
    w exp(m w) each; that less the target is the dual's slope, and the sum of
    w w exp(m w) over those below the most copies its curvature.  A step that
    leaves the range known to hold the solution is replaced by its middle.  Each
    step's multipliers are a table in the shared folder.
    """
    spark = sizes.sparkSession
    key = lambda name: F.col("source").eqNullSafe(F.col(name))
    sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    means = counts.groupBy(F.col("source").alias("s")).agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = sources.join(means, key("s"), "left").drop("s").withColumns(
        {
            "full": F.col("target") >= F.col("source_size") * most * (1 - 1e-12), "multiplier": F.lit(0.0), "low": F.lit(-FARTHEST),
            "high": F.lit(FARTHEST), "error": F.lit(1.0),
        }
    )
    state.write.parquet(f"{path}/step0")
    for step in range(1, STEPS + 1):
        state = spark.read.parquet(f"{path}/step{step - 1}")
        given = F.col("n") * F.col("size") * rate(most)
        bend = F.when(rate(most) < most, given * F.col("size") / F.col("mean")).otherwise(0.0)
        known = state.where("target > 0 and not full").select(F.col("source").alias("s"), "target", "full", "multiplier", "mean")
        sums = counts.join(known, key("s")).groupBy("s").agg(F.sum(given).alias("given"), F.sum(bend).alias("bend"))
        below, m = F.col("given") < F.col("target"), F.col("multiplier")
        moved = state.join(sums, key("s"), "left").withColumns({"low": F.when(below, m).otherwise(F.col("low")), "high": F.when(below, F.col("high")).otherwise(m)})
        newton = m - F.try_divide(F.col("given") - F.col("target"), "bend")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        following = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        error = F.coalesce(F.abs(F.col("given") / F.col("target") - 1), F.lit(0.0))
        moved = moved.withColumn("error", error).withColumn("multiplier", F.when(F.col("error") > PRECISION, following).otherwise(m))
        moved.select(*state.columns).write.parquet(f"{path}/step{step}")
        state = spark.read.parquet(f"{path}/step{step}")
        if (state.agg(F.max("error")).first()[0] or 0) <= PRECISION:
            break
    return state.select("source", "source_size", "target", "mean", "full", "multiplier")


def _extra(rows: DataFrame, path: str) -> DataFrame:
    """One pass of extra copies: documents in order of hash while they fit into what their source still needs.

    Running sums are formed within cells of the hash and over the cells, so no source has to be in one task.
    """
    cell = F.shiftrightunsigned("draw", 52)
    open_ = F.col("draw").isNotNull() & (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("need"))
    fits = rows.where(open_).withColumn("cell", cell)
    cells = fits.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("source").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "cell").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    run = fits.withColumn("run", F.sum("size").over(within)).join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
    run = run.withColumn("extra", (F.col("before") + F.col("run") <= F.col("need")).cast("int")).select(*rows.columns)
    rest = rows.where(~open_)
    rest.unionByName(run).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    return rows


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` of every row."""
    spark = docs.sparkSession
    path = scratch_path(spark, "mix")
    docs.select("doc_id", "source", word_count().alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    sources = balance(sizes, targets(sizes, weights, share, most), path, most).withColumnRenamed("source", "s")
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("s"))).withColumn("rate", rate(most))
    whole = F.floor(F.col("rate") + 1e-9)
    # Whoever has the larger remainder tends to come first; without a remainder there is no draw.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    turn = chance / F.when(F.col("rate") - whole > 1e-9, F.col("rate") - whole)
    rows = rows.select(
        "doc_id", "source", "size", "source_size", "target", whole.cast("int").alias("whole"),
        F.floor(turn / (1 + turn) * F.lit(float(1 << 62))).cast("long").alias("draw"), F.lit(0).alias("extra"),
    )
    for i in range(PASSES):
        got = rows.groupBy(F.col("source").alias("s")).agg(F.sum(F.col("size") * (F.col("whole") + F.col("extra"))).alias("got"))
        rows = rows.join(got, F.col("source").eqNullSafe(F.col("s"))).withColumn("need", F.col("target") - F.col("got")).drop("s", "got")
        rows = _extra(rows, f"{path}/pass{i}").drop("need")
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))

"""The distribution of daily returns: moments, quantiles, histogram and KDE.

Pooled ranges (histogram, KDE) are one row per pool and reach the rows by a
join on the pool's keys.  The join is left to the planner: with adaptive
execution it is broadcast when the measured range table is under
``spark.sql.autoBroadcastJoinThreshold`` (one pool, or a few thousand watchlist
requests) and shuffled on the pool keys when there are more pools than that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.numeric import exact_quotient, round_half_even, sample_std_from_sums
from pricelab.operators.returns import SYMBOL

QUANTILES = (0.01, 0.99)
BINS = 50
KDE_POINTS = 200
APPROX_ACCURACY = 1000
POOL = "_pool"


def _valid(returns: DataFrame) -> DataFrame:
    return returns.where(F.col("k").isNotNull())


def moment_columns(n: Column, s1: Column, s2: Column, lo: Column, hi: Column) -> list[Column]:
    """``mean_return``, ``stddev_return``, ``min_return``, ``max_return`` to 5
    decimals; the mean is exact."""
    return [
        F.when(n > 0, exact_quotient(s1, n * F.lit(100), 5)).alias("mean_return"),
        round_half_even(sample_std_from_sums(n, s1, s2) / F.lit(100.0), 5).alias("stddev_return"),
        round_half_even(lo, 5).alias("min_return"),
        round_half_even(hi, 5).alias("max_return"),
    ]


def moment_aggregates() -> list[Column]:
    k = F.col("k")
    return [
        F.count(k).alias("n"),
        F.sum(k).alias("s1"),
        F.sum(k * k).alias("s2"),
        F.min("daily_return").alias("lo"),
        F.max("daily_return").alias("hi"),
    ]


def return_stats(returns: DataFrame, keys: Sequence[str] = SYMBOL, requested: DataFrame | None = None) -> DataFrame:
    """Per series: mean, sample deviation, minimum and maximum return.

    With ``requested`` (a DataFrame of series keys), one row per requested
    series, all NULL where it has no returns.
    """
    agg = returns.groupBy(*keys).agg(*moment_aggregates())
    cols = moment_columns(F.col("n"), F.col("s1"), F.col("s2"), F.col("lo"), F.col("hi"))
    stats = agg.select(*keys, *cols)
    if requested is None:
        return stats
    return requested.join(stats, list(keys), "left")


def quantile_aggregate(value: str, quantiles=QUANTILES, times: str | None = None) -> Column:
    """Exact quantiles of ``value`` as one aggregate, linearly interpolated
    between the order statistics at ``floor(h)`` and ``ceil(h)``,
    h = (n - 1) q, NULLs ignored.  ``times`` names a column that says how often a row counts.

    Spark's ``percentile`` keeps a count per distinct value and merges
    partial counts map-side, so no group's rows are sorted or held together;
    returns in whole hundredths have a few hundred distinct values per
    series, however long it is.
    """
    frequency = F.lit(1) if times is None else F.col(times)
    return F.percentile(F.col(value), F.array(*[F.lit(float(q)) for q in quantiles]), frequency)


def exact_quantiles(values: DataFrame, value: str, keys: Sequence[str], quantiles=QUANTILES) -> DataFrame:
    """``keys, _q0, _q1, ...``: exact quantiles of ``value`` per group with at
    least one non-NULL value (see :func:`quantile_aggregate`).

    Equal values are counted first: that needs no object for each group, so any
    number of groups fits a task, and few rows are left to shuffle."""
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_times"))
    agg = counts.groupBy(*keys).agg(quantile_aggregate(value, quantiles, "_times").alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(f"_q{i}") for i in range(len(quantiles))])


def return_quantiles(returns: DataFrame, keys: Sequence[str] = SYMBOL, quantiles=QUANTILES) -> DataFrame:
    """Exact 1% and 99% quantiles of the returns per series with returns."""
    q = exact_quantiles(returns, "daily_return", keys, quantiles)
    return q.select(*keys, F.col("_q0").alias("q01"), F.col("_q1").alias("q99"))


def approx_return_quantiles(
    returns: DataFrame, keys: Sequence[str] = SYMBOL, quantiles=QUANTILES, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate quantiles per series from a mergeable sketch; the rank error
    is at most 1 / ``accuracy`` of the series' returns."""
    q = F.percentile_approx("daily_return", [float(x) for x in quantiles], accuracy)
    agg = _valid(returns).groupBy(*keys).agg(q.alias("q"))
    return agg.select(*keys, F.col("q")[0].alias("q01"), F.col("q")[1].alias("q99"))


def _pool_keys(df: DataFrame, pool: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if pool:
        return df, list(pool)
    return df.withColumn(POOL, F.lit(0)), [POOL]


def value_counts(valid: DataFrame, pk: list[str], keys: Sequence[str]) -> DataFrame:
    """``c`` = how often each return value occurs per series of a pool: a few
    hundred rows per series, however long, combined map-side."""
    series = [k for k in keys if k not in pk]
    return valid.groupBy(*pk, *series, "k", "daily_return").agg(F.count(F.lit(1)).alias("c"))


def pooled_range(counts: DataFrame, pk: list[str]) -> DataFrame:
    """``lo, hi`` of each pool's returns from :func:`value_counts`.

    Reads the same columns (``c`` included) as the other branches over the
    counts, so the planner computes the counts once and reuses their shuffle.
    """
    present = F.col("c") > 0
    return counts.groupBy(*pk).agg(
        F.min(F.when(present, F.col("daily_return"))).alias("lo"),
        F.max(F.when(present, F.col("daily_return"))).alias("hi"),
    )


def return_histogram(
    returns: DataFrame, keys: Sequence[str] = SYMBOL, pool: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Counts of returns per series in ``bins`` equal bins over the range pooled
    across the series of a pool, with counts stacked in series order.

    A value x is in bin ``#{j in 1..bins-1 : x >= lo + j * w}``, so the last
    bin is closed.  If the pool's range is one value it is widened by 0.5 each
    way.  Empty bins are 0 rows, for every series that has returns.

    Works on the per-value counts: the pooled range joins back to them, the
    binned counts of a series gather into a map of at most ``bins`` entries,
    and the full grid of bins is generated from that map, so the returns are
    read once and no grid is joined.
    """
    valid, pk = _pool_keys(_valid(returns), pool)
    series = [k for k in keys if k not in pk]
    counts = value_counts(valid, pk, keys)
    rng = pooled_range(counts, pk)
    widen = F.col("lo") == F.col("hi")
    rng = rng.select(
        *pk,
        F.when(widen, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(widen, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    x, lo, w = F.col("daily_return"), F.col("lo"), F.col("w")
    in_bin = F.size(F.filter(F.sequence(F.lit(1), F.lit(bins - 1)), lambda j: x >= lo + j * w))
    per_bin = (
        counts.join(rng, pk)
        .groupBy(*pk, *series, "lo", "w", in_bin.alias("bin"))
        .agg(F.sum("c").alias("n"))
    )
    per_series = per_bin.groupBy(*pk, *series, "lo", "w").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m")
    )
    grid = per_series.select(*pk, *series, "lo", "w", "m", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    n = F.coalesce(F.col("m")[F.col("bin")], F.lit(0)).cast("bigint")
    stack = Window.partitionBy(*pk, "bin").orderBy(*series).rowsBetween(Window.unboundedPreceding, 0)
    full = grid.withColumn("n", n)
    return full.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * w).alias("bin_low"),
        (lo + F.col("bin") * w + w).alias("bin_high"),
        "n",
        F.sum("n").over(stack).cast("bigint").alias("stacked_n"),
    )


def return_kde(
    returns: DataFrame,
    keys: Sequence[str] = SYMBOL,
    pool: Sequence[str] = (),
    points: int = KDE_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Gaussian kernel density of each series' returns on ``points`` grid points
    over the pooled range, with Scott's bandwidth s * n^(-1/5).

    ``scaled_count`` is the density times n times the width of one of
    ``bins`` histogram bins.  Series with fewer than two returns or a
    constant one are left out.  Returns are counted per distinct value first,
    so the kernel sum runs over distinct values, not rows.
    """
    valid, pk = _pool_keys(_valid(returns), pool)
    values = value_counts(valid, pk, keys)
    rng = pooled_range(values, pk)
    whole = Window.partitionBy(*keys)
    c, k = F.col("c"), F.col("k")
    values = (
        values.withColumn("n", F.sum(c).over(whole))
        .withColumn("s1", F.sum(c * k).over(whole))
        .withColumn("s2", F.sum(c * k * k).over(whole))
        .withColumn("s", sample_std_from_sums(F.col("n"), F.col("s1"), F.col("s2")) / F.lit(100.0))
        .where(F.col("s") > 0)
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    grid = values.join(rng, pk).withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    z = (x - F.col("daily_return")) / F.col("h")
    grid = grid.withColumn("x", x).withColumn("term", c * F.exp(-z * z / F.lit(2.0)))
    dens = grid.groupBy(*keys, "grid_index").agg(
        F.first("x").alias("x"),
        F.sum("term").alias("t"),
        F.first("n").alias("n"),
        F.first("h").alias("h"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
    )
    density = F.col("t") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return dens.select(
        *keys,
        F.col("grid_index").cast("int").alias("grid_index"),
        "x",
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("scaled_count"),
    )

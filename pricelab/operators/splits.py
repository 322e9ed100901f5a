"""Prices on each symbol's latest share count, so that splits are no losses."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.selection import dedup_bars

SPLIT_FACTORS = (2, 3, 4, 5, 10, 20)
#: How far, in log terms, a fall or rise may lie from a factor to count as that split.
SPLIT_BAND = 0.1

PRICES = ("open", "high", "low", "close")


def split_adjusted(prices: DataFrame, factors: Sequence[float] = SPLIT_FACTORS, band: float = SPLIT_BAND) -> DataFrame:
    """One bar per (trade_date, symbol), restated on the symbol's latest share
    count, with the ``split_factor`` found on that day (1 without a split).

    A split shows as a close that is about one of ``factors`` times lower, or
    higher for a reverse split, than the last positive, finite close before it.
    Prices before it are divided by the factor and volumes multiplied.  Of
    repeated bars the one with the lowest close stands; NaN counts as missing.
    Restating the result again changes no price or volume.
    """
    # Spark sorts NaN after all numbers, which puts missing values last.
    comparable = {c: F.coalesce(c, F.lit(float("nan"))) for c in PRICES}
    bars = dedup_bars(prices.withColumns(comparable)).withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in PRICES})

    series = Window.partitionBy("symbol")
    before = series.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    usable = F.when((F.col("close") > 0) & (F.col("close") < float("inf")), F.col("close"))
    fall = F.log(F.last(usable, ignorenulls=True).over(before) / usable)
    ratios = [r for f in factors for r in (float(f), 1 / f)]
    nearest = F.least(*[F.struct(F.abs(F.col("fall") - math.log(r)).alias("off"), F.lit(r).alias("ratio")) for r in ratios])
    split = F.when(nearest["off"] <= band, nearest["ratio"]).otherwise(1.0)

    found = bars.withColumn("fall", fall).withColumn("split_factor", split)
    found = found.withColumn("shares", F.coalesce(F.product("split_factor").over(later), F.lit(1.0)))
    volume = F.when(F.col("shares") == 1, F.col("volume")).otherwise(F.rint(F.col("volume") * F.col("shares")).cast("bigint"))
    return found.select("trade_date", "symbol", *[(F.col(c) / F.col("shares")).alias(c) for c in PRICES], volume.alias("volume"), "split_factor")

"""What the stored tables lack: missing market days, and fetches on another price scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bars of fetches that a task compares, on average.
TASK_BARS = 250_000


def price_gaps(prices: DataFrame) -> DataFrame:
    """Each run of market days on which a listed symbol has no usable close.

    Market days are the dates of the whole table, numbered in order, so that a
    run shows as a step of more than one between two priced days.  A symbol is
    listed from its first to its last date.  ``unpriced_days`` are those days of
    a run on which it has a row, but no positive, finite close.
    """
    # One row per date of the calendar, so one task can number them.
    days = prices.select("trade_date").where("trade_date is not null").distinct().select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("day")
    )
    priced = F.coalesce((F.col("close") > 0) & (F.col("close") < float("inf")), F.lit(False))
    rows = prices.groupBy("symbol", "trade_date").agg(F.max(priced).alias("priced")).join(days, "trade_date")
    so_far = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # A stretch begins with a priced day and holds the unpriced ones after it; the first may lack one.
    stretches = rows.withColumn("stretch", F.count_if("priced").over(so_far)).groupBy("symbol", "stretch").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count_if(~F.col("priced")).alias("unpriced_days")
    )
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("stretch"))
    gaps = stretches.select(
        "symbol",
        (F.col("first") + F.when(F.col("stretch") > 0, 1).otherwise(0)).alias("from"),
        F.coalesce(following - 1, "last").alias("to"),
        "unpriced_days",
    ).where(F.col("from") <= F.col("to"))
    dated = lambda number, name: days.select(F.col("day").alias(number), F.col("trade_date").alias(name))
    return gaps.join(dated("from", "gap_start"), "from").join(dated("to", "gap_end"), "to").select(
        "symbol", "gap_start", "gap_end", (F.col("to") - F.col("from") + 1).cast("bigint").alias("missing_days"), "unpriced_days"
    )


def fetch_scale_audit(bars: DataFrame, bar_count: int | None = None) -> DataFrame:
    """Per fetch and symbol, how its closes compare with those that came first
    for the same days.

    ``bars`` are cleaned (see ``clean_raw_bars_rows``); rows with the same
    ``payload_seq`` and ``pos`` are copies.  A fetch is ``rescaled`` if more than
    half of the closes that can be compared differ.

    The tasks grow in number with the bars, not in size.  ``bar_count`` is about how
    many bars there are, where that is known; otherwise they are counted.
    """
    tasks = max(1, math.ceil((bars.count() if bar_count is None else bar_count) / TASK_BARS))
    # Copies share their day, so one shuffle by day serves to drop them and to find each day's first bar.
    bars = bars.select("payload_seq", "pos", "symbol", "trade_date", "close").repartition(tasks, "trade_date", "symbol").distinct()
    arrival = Window.partitionBy("trade_date", "symbol").orderBy("payload_seq", "pos")
    rows = bars.select("*", F.row_number().over(arrival).alias("place"), F.first("close").over(arrival).alias("first_close"))
    sound = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    ratio = F.when((F.col("place") > 1) & sound("close") & sound("first_close"), F.col("close") / F.col("first_close"))
    rows = rows.select("payload_seq", "symbol", ratio.alias("ratio"), (F.col("close") != F.col("first_close")).alias("differs"))
    # The bars of a fetch lie on different days: combining them before they meet would only take memory.
    found = rows.repartition(tasks, "payload_seq", "symbol").groupBy("payload_seq", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count("ratio").alias("compared"),
        F.count_if(F.col("ratio").isNotNull() & F.col("differs")).alias("differing"),
        F.percentile("ratio", 0.5).alias("median_ratio"),
    )
    return found.withColumn("rescaled", 2 * F.col("differing") > F.col("compared"))

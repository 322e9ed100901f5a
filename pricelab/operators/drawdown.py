"""The maximum drawdown episode of each series: peak, trough and recovery.

The trough is found with a whole-series window, which shares the exchange and
sort of the running window; the peak date and the recovery are then
conditional minima in one aggregate on the same partitioning.  No range join
is needed for the forward lookup of the recovery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.returns import SYMBOL

EPISODE_COLUMNS = (
    "peak_date",
    "peak_close",
    "trough_date",
    "trough_close",
    "max_drawdown_pct",
    "recovery_date",
    "recovery_close",
    "decline_days",
    "recovery_days",
    "total_days",
)


def with_trough(running: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Attach ``trough``: the earliest bar with the lowest drawdown of the series."""
    whole = Window.partitionBy(*keys)
    trough = F.min(
        F.struct(
            F.col("drawdown_pct").isNull().alias("missing"),
            F.col("drawdown_pct").alias("pct"),
            F.col("trade_date").alias("date"),
            F.col("close").alias("close"),
            F.col("running_peak").alias("peak"),
        )
    ).over(whole)
    return running.withColumn("trough", trough)


def episode_aggregates() -> list:
    """Aggregates over rows carrying ``trough`` that locate the episode."""
    t = F.col("trough")
    at_peak = (F.col("running_peak") == t["peak"]) & (F.col("trade_date") <= t["date"])
    recovered = (F.col("trade_date") >= t["date"]) & (F.col("close") >= t["peak"])
    return [
        F.min(t).alias("trough"),
        F.min(F.when(at_peak, F.col("trade_date"))).alias("peak_date"),
        F.min(F.when(recovered, F.struct(F.col("trade_date").alias("date"), F.col("close").alias("close")))).alias(
            "recovery"
        ),
    ]


def episode_columns() -> list:
    """The ten episode fields from the aggregates of :func:`episode_aggregates`."""
    t, r = F.col("trough"), F.col("recovery")
    peak_date = F.col("peak_date")
    return [
        peak_date.alias("peak_date"),
        t["peak"].alias("peak_close"),
        t["date"].alias("trough_date"),
        t["close"].alias("trough_close"),
        t["pct"].alias("max_drawdown_pct"),
        r["date"].alias("recovery_date"),
        r["close"].alias("recovery_close"),
        F.datediff(t["date"], peak_date).cast("bigint").alias("decline_days"),
        F.datediff(r["date"], t["date"]).cast("bigint").alias("recovery_days"),
        F.datediff(r["date"], peak_date).cast("bigint").alias("total_days"),
    ]


def drawdown_episodes(running: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """One row per series with the ten episode fields.

    ``running`` carries ``trade_date``, ``close``, ``running_peak`` and
    ``drawdown_pct``.  A series that never recovers keeps NULL recovery fields.
    """
    agg = with_trough(running, keys).groupBy(*keys).agg(*episode_aggregates())
    return agg.select(*keys, *episode_columns())


def max_drawdown_trough(running: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Per series: trough date and close, the peak it fell from and the depth."""
    return drawdown_episodes(running, keys).select(
        *keys, "trough_date", "trough_close", "peak_close", "max_drawdown_pct"
    )


def drawdown_peak_date(running: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Per series: the first date the peak before the deepest drawdown was reached."""
    return drawdown_episodes(running, keys).select(*keys, "peak_date")


def drawdown_recovery(running: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Per series: the first bar from the trough on whose close regains the peak."""
    return drawdown_episodes(running, keys).select(*keys, "recovery_date", "recovery_close")

"""The daily risk table and the per-symbol risk summary.

Lag, running, rolling and whole-series windows share one partitioning by the
series keys and one sort by date, and the summary's single aggregate reuses
that partitioning: one exchange after the deduplicating aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.numeric import round_half_even
from pricelab.operators.distribution import moment_columns, quantile_aggregate
from pricelab.operators.drawdown import episode_aggregates, with_trough
from pricelab.operators.returns import SYMBOL, annual_columns, series_window, with_returns, with_running
from pricelab.operators.volatility import window_volatility, with_rolling_sums

RISK_COLUMNS = (
    "trade_date",
    "symbol",
    "open",
    "close",
    "daily_return",
    "annual_return",
    "annual_volatility",
    "sharpe_ratio",
    "running_peak",
    "drawdown_pct",
    "running_min_close",
)


def risk_table(bars: DataFrame, keys: Sequence[str] = SYMBOL, row_index: bool = True, known: bool = False) -> DataFrame:
    """Per bar: prices, the daily return, the series' annual figures repeated
    on every row, running peak, drawdown and running minimum close, led by a
    0-based ``row_index`` within the series.

    ``known`` says that the bars know their series, as those of
    :func:`pricelab.plans.watchlists.request_bars` with ``running`` do: then nothing is sorted or moved.
    """
    lead = [F.col(c) for c in keys if c != "symbol"]
    if known:
        returns = with_returns(bars, keys, F.col("previous_close"))
        df = with_running(returns, keys, F.col("highest_close"), F.col("lowest_close"))
        return df.select(*lead, *["row_index"] * row_index, *RISK_COLUMNS)
    df = with_running(with_returns(bars, keys), keys)
    whole = Window.partitionBy(*keys)
    k = F.col("k")
    df = (
        df.withColumn("_n", F.count(k).over(whole))
        .withColumn("_s1", F.sum(k).over(whole))
        .withColumn("_s2", F.sum(k * k).over(whole))
    )
    if row_index:
        lead.append((F.row_number().over(series_window(keys)) - 1).cast("bigint").alias("row_index"))
    annual = annual_columns(F.col("_n"), F.col("_s1"), F.col("_s2"))
    cols = []
    for c in RISK_COLUMNS:
        if c in ("annual_return", "annual_volatility", "sharpe_ratio"):
            cols.append(annual[("annual_return", "annual_volatility", "sharpe_ratio").index(c)])
        else:
            cols.append(F.col(c))
    return df.select(*lead, *cols)


def risk_summary(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """One row per series: bar count, annual figures, the maximum drawdown
    episode's dates and depth, first-window 20- and 100-bar volatilities,
    return mean and deviation, and the 1% and 99% quantiles, all from one
    aggregate over the windowed series (no second pass over the bars)."""
    df = with_rolling_sums(with_trough(with_running(with_returns(bars, keys), keys), keys), keys)
    df = df.withColumn("vol_20", window_volatility(20, keys)).withColumn("vol_100", window_volatility(100, keys))
    k = F.col("k")
    rn = F.col("_rn")
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(k).alias("n"),
        F.sum(k).alias("s1"),
        F.sum(k * k).alias("s2"),
        F.min("daily_return").alias("lo"),
        F.max("daily_return").alias("hi"),
        *episode_aggregates(),
        F.max(F.when(rn == 21, F.col("vol_20"))).alias("v20"),
        F.max(F.when(rn == 101, F.col("vol_100"))).alias("v100"),
        quantile_aggregate("daily_return").alias("q"),
    )
    n, s1, s2 = F.col("n"), F.col("s1"), F.col("s2")
    moments = moment_columns(n, s1, s2, F.col("lo"), F.col("hi"))
    return agg.select(
        *keys,
        F.col("bars").cast("bigint").alias("bars"),
        *annual_columns(n, s1, s2),
        F.col("trough")["pct"].alias("max_drawdown_pct"),
        F.col("peak_date"),
        F.col("trough")["date"].alias("trough_date"),
        F.col("recovery")["date"].alias("recovery_date"),
        round_half_even(F.col("v20"), 5).alias("daily_vol_20"),
        round_half_even(F.col("v100"), 5).alias("daily_vol_100"),
        moments[0],
        moments[1],
        F.col("q")[0].alias("q01"),
        F.col("q")[1].alias("q99"),
    )

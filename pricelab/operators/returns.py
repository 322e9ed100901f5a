"""Daily log returns, running peak, drawdown and the annual figures.

Returns are ln(close / previous bar's close) rounded half to even to cents of a
unit, as whole hundredths ``k`` plus the double ``daily_return = k / 100``.
The annual figures are derived from ``k`` so that sums are exact.  Analyses that
need small moves take the unrounded returns of :func:`with_exact_returns`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelab.functions.numeric import exact_quotient, round_half_even, sample_std_from_sums

SYMBOL = ("symbol",)
TRADING_DAYS = 252
RISK_FREE_RATE = 0.0425


def series_window(keys: Sequence[str] = SYMBOL) -> WindowSpec:
    """Each series in date order."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def running_window(keys: Sequence[str] = SYMBOL) -> WindowSpec:
    """From the first bar of a series up to the current one."""
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_returns(bars: DataFrame, keys: Sequence[str] = SYMBOL, previous: Column | None = None) -> DataFrame:
    """Add ``k`` (return in whole hundredths) and ``daily_return``.

    NULL on a series' first bar and wherever this or the previous close is NULL
    or 0; the ratio is only formed when both are usable, so ANSI division
    never fails.  ``previous`` is the previous close where the bars have it
    already: then nothing is sorted or moved.
    """
    prev = F.lag("close").over(series_window(keys)) if previous is None else previous
    close = F.col("close")
    usable = (close != 0) & (prev != 0)
    log_ratio = F.when(usable, F.log(close / prev))
    k = F.rint(log_ratio * F.lit(100.0)).cast("bigint")
    return bars.withColumn("k", k).withColumn("daily_return", F.col("k") / F.lit(100.0))


def with_exact_returns(bars: DataFrame, keys: Sequence[str] = SYMBOL, previous: Column | None = None) -> DataFrame:
    """Add the unrounded ``simple_return`` (close / previous close - 1) and
    ``log_return`` of each bar.

    Both are NULL on a series' first bar and wherever this or the previous
    close is not a positive, finite number.  ``previous`` as in :func:`with_returns`.
    """
    sound = lambda c: (c > 0) & (c < float("inf"))
    close, prev = F.col("close"), F.col("_prev")
    ratio = F.when(sound(close) & sound(prev), close / prev)
    rows = bars.withColumn("_prev", F.lag("close").over(series_window(keys)) if previous is None else previous)
    return rows.withColumns({"simple_return": ratio - 1, "log_return": F.log(ratio)}).drop("_prev")


def with_running(
    df: DataFrame, keys: Sequence[str] = SYMBOL, highest: Column | None = None, lowest: Column | None = None
) -> DataFrame:
    """Add ``running_peak``, ``drawdown_pct`` and ``running_min_close``.

    The peak starts from 0 and skips NULL closes; the drawdown is 0 at a peak
    and on a NULL close; the running minimum is NULL until the first close.
    ``highest`` and ``lowest`` are the extreme closes so far where the bars have
    them already: then nothing is sorted or moved.
    """
    run = running_window(keys)
    peak = F.greatest(F.max("close").over(run) if highest is None else highest, F.lit(0.0))
    return (
        df.withColumn("running_peak", peak)
        .withColumn(
            "drawdown_pct",
            F.when(
                F.col("running_peak") > F.col("close"),
                round_half_even((F.try_divide(F.col("close"), F.col("running_peak")) - F.lit(1.0)) * F.lit(100.0), 2),
            ).otherwise(F.lit(0.0)),
        )
        .withColumn("running_min_close", F.min("close").over(run) if lowest is None else lowest)
    )


def annual_return_of(n: Column, s1: Column, trading_days: int = TRADING_DAYS) -> Column:
    """mean(r) * ``trading_days`` from the count and sum of hundredths, exact, 2 decimals."""
    return exact_quotient(s1 * F.lit(trading_days), n * F.lit(100), 2)


def annual_volatility_of(n: Column, s1: Column, s2: Column, trading_days: int = TRADING_DAYS) -> Column:
    """Sample standard deviation of r times sqrt(``trading_days``), 2 decimals."""
    return round_half_even(sample_std_from_sums(n, s1, s2) / F.lit(100.0) * F.lit(math.sqrt(trading_days)), 2)


def sharpe_ratio_of(
    annual_return: Column, annual_volatility: Column, risk_free_rate: float = RISK_FREE_RATE
) -> Column:
    """(annual_return - ``risk_free_rate``) / annual_volatility from the rounded inputs;
    NULL for a NULL or zero volatility, never infinite."""
    usable = annual_volatility.isNotNull() & (annual_volatility != 0)
    return F.when(usable, round_half_even((annual_return - F.lit(float(risk_free_rate))) / annual_volatility, 2))


def return_sums() -> list[Column]:
    """Aggregates ``n``, ``s1``, ``s2`` over the hundredths of a series."""
    k = F.col("k")
    return [F.count(k).alias("n"), F.sum(k).alias("s1"), F.sum(k * k).alias("s2")]


def annual_columns(
    n: Column, s1: Column, s2: Column, trading_days: int = TRADING_DAYS, risk_free_rate: float = RISK_FREE_RATE
) -> list[Column]:
    """``annual_return``, ``annual_volatility`` and ``sharpe_ratio`` columns."""
    ar = annual_return_of(n, s1, trading_days)
    av = annual_volatility_of(n, s1, s2, trading_days)
    sharpe = sharpe_ratio_of(ar, av, risk_free_rate)
    return [ar.alias("annual_return"), av.alias("annual_volatility"), sharpe.alias("sharpe_ratio")]


def annual_metrics(
    returns: DataFrame,
    keys: Sequence[str] = SYMBOL,
    trading_days: int = TRADING_DAYS,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """One row per series with ``annual_return``, ``annual_volatility`` and
    ``sharpe_ratio``.  Reuses the partitioning of the return window."""
    sums = returns.groupBy(*keys).agg(*return_sums())
    return sums.select(*keys, *annual_columns(F.col("n"), F.col("s1"), F.col("s2"), trading_days, risk_free_rate))

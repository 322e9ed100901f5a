"""Rolling and first-window volatility of daily returns.

Windows count bars, not days.  Each window's count, sum and sum of squares of
the integer returns come from running prefix sums minus their value N rows
earlier, so every window costs O(1) per row whatever its length, and the
variance is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.functions.dates import DateLike, as_date
from pricelab.functions.numeric import SQRT_TRADING_DAYS, round_half_even, sample_std_from_sums
from pricelab.operators.returns import SYMBOL, running_window, series_window

WINDOWS = (20, 40, 60, 80, 100)
# The yearly chart leaves out the 80-day window.
ANNUAL_CHART_WINDOWS = (20, 40, 60, 100)
MIN_RANGE_DAYS = 20


def check_range(start: DateLike, end: DateLike, min_days: int = MIN_RANGE_DAYS) -> None:
    """Refuse a range shorter than ``min_days`` calendar days (end - start)."""
    s, e = as_date(start), as_date(end)
    if s is not None and e is not None and (e - s).days < min_days:
        raise ValueError(f"range {s} to {e} is under {min_days} calendar days")


def with_rolling_sums(returns: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add ``_rn`` (1-based bar number) and running ``_cn``, ``_c1``, ``_c2``."""
    run = running_window(keys)
    k = F.col("k")
    return (
        returns.withColumn("_rn", F.row_number().over(series_window(keys)))
        .withColumn("_cn", F.count(k).over(run))
        .withColumn("_c1", F.coalesce(F.sum(k).over(run), F.lit(0)))
        .withColumn("_c2", F.coalesce(F.sum(k * k).over(run), F.lit(0)))
    )


def window_volatility(n_window: int, keys: Sequence[str] = SYMBOL) -> Column:
    """Sample deviation of the last ``n_window`` returns; NULL unless all exist.

    Needs the columns of :func:`with_rolling_sums`.
    """
    w = series_window(keys)

    def back(c: str) -> Column:
        return F.col(c) - F.lag(c, n_window, 0).over(w)

    n, s1, s2 = back("_cn"), back("_c1"), back("_c2")
    full = (F.col("_rn") >= F.lit(n_window)) & (n == F.lit(n_window))
    return F.when(full, sample_std_from_sums(n, s1, s2) / F.lit(100.0))


def rolling_volatility(returns: DataFrame, keys: Sequence[str] = SYMBOL, windows=WINDOWS) -> DataFrame:
    """Per bar, ``vol_N`` for each window N, unrounded."""
    df = with_rolling_sums(returns, keys)
    return df.select(
        "trade_date", *keys, *[window_volatility(n, keys).alias(f"vol_{n}") for n in windows]
    )


def volatility_snapshot(returns: DataFrame, keys: Sequence[str] = SYMBOL, windows=WINDOWS) -> DataFrame:
    """Per series, the first full window of each length: the deviation of
    returns 2 to N + 1 to 5 decimals, and that rounded value times sqrt(252)
    to 5 decimals.  NULL where the window is never filled."""
    numbered = returns.withColumn("_rn", F.row_number().over(series_window(keys)))
    sums = []
    for n in windows:
        k = F.when(F.col("_rn") <= F.lit(n + 1), F.col("k"))
        sums += [F.count(k).alias(f"_n_{n}"), F.sum(k).alias(f"_s1_{n}"), F.sum(k * k).alias(f"_s2_{n}")]
    agg = numbered.groupBy(*keys).agg(*sums)
    daily = [
        F.when(
            F.col(f"_n_{n}") == F.lit(n),
            round_half_even(sample_std_from_sums(F.col(f"_n_{n}"), F.col(f"_s1_{n}"), F.col(f"_s2_{n}")) / F.lit(100.0), 5),
        ).alias(f"daily_vol_{n}")
        for n in windows
    ]
    agg = agg.select(*keys, *daily)
    annual = [round_half_even(F.col(f"daily_vol_{n}") * F.lit(SQRT_TRADING_DAYS), 5).alias(f"annual_vol_{n}") for n in windows]
    return agg.select(*keys, *[f"daily_vol_{n}" for n in windows], *annual)


def _long(snapshot: DataFrame, prefix: str, windows, keys: Sequence[str]) -> DataFrame:
    ids = list(keys)
    cols = [f"{prefix}_{n}" for n in windows]
    long = snapshot.select(*ids, *cols).unpivot(ids, cols, "measure", "volatility")
    return long.select(
        *ids,
        F.regexp_extract("measure", "([0-9]+)$", 1).cast("int").alias("window_days"),
        "volatility",
    )


def daily_volatility_long(snapshot: DataFrame, keys: Sequence[str] = SYMBOL, windows=WINDOWS) -> DataFrame:
    """The daily snapshot volatilities as ``symbol, window_days, volatility``;
    unfilled windows stay as NULL rows."""
    return _long(snapshot, "daily_vol", windows, keys)


def annual_volatility_long(
    snapshot: DataFrame, keys: Sequence[str] = SYMBOL, windows=ANNUAL_CHART_WINDOWS
) -> DataFrame:
    """The annualised snapshot volatilities as long rows, by default for the
    windows the yearly chart shows."""
    return _long(snapshot, "annual_vol", windows, keys)

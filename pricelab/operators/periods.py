"""Weekly, monthly, quarterly and yearly bars from daily ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.operators.returns import with_exact_returns

PERIODS = ("week", "month", "quarter", "year")


def period_bars(bars: DataFrame, period: str = "month") -> DataFrame:
    """One bar per symbol and calendar period with daily ``bars``.

    ``period_start`` is the period's first calendar day; weeks begin on Monday,
    across the end of a year too.  Missing values are skipped: the open is the
    first there is and the close the last.  ``period_return`` is the log return
    on the close of the symbol's previous period with bars.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    at = lambda c: F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col("trade_date"))
    whole = bars.groupBy("symbol", F.trunc("trade_date", period).alias("period_start")).agg(
        F.min_by("open", at("open")).alias("open"),
        F.max(number("high")).alias("high"),
        F.min(number("low")).alias("low"),
        F.max_by("close", at("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    returns = with_exact_returns(whole.withColumnRenamed("period_start", "trade_date")).withColumnRenamed("trade_date", "period_start")
    return returns.select(
        "symbol", "period_start", "open", "high", "low", "close", "volume", "trading_days", F.col("log_return").alias("period_return")
    )

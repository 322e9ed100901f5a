"""How well past volatility foretells the volatility to come."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.operators.volatility import WINDOWS

HORIZON = 20
#: Errors closer than this count as equal, and the shorter window as the better one.
TIE = 1e-8


def volatility_window_backtest(returns: DataFrame, windows: Sequence[int] = WINDOWS, horizon: int = HORIZON) -> DataFrame:
    """Per symbol and window length: the mean and root mean square error of the
    deviation of the last returns as a forecast of that of the next ``horizon``,
    and whether this window forecasts the symbol best.

    ``returns`` holds the unrounded ``log_return``; NULL ones are left out.  All
    windows face the same tests: the days with enough returns before them for
    the longest window, and ``horizon`` returns after.
    """
    windows = sorted(set(windows))
    # Days without a return go to the end, so that windows count returns and a symbol without any keeps a row.
    series = Window.partitionBy("symbol").orderBy(F.col("log_return").isNull(), "trade_date")
    ahead = series.rowsBetween(1, horizon)
    tested = (
        F.col("log_return").isNotNull() & (F.row_number().over(series) >= windows[-1]) & (F.count("log_return").over(ahead) == horizon)
    )
    actual = F.stddev_samp("log_return").over(ahead)
    errors = {f"error_{n}": F.when(tested, F.stddev_samp("log_return").over(series.rowsBetween(1 - n, 0)) - actual) for n in windows}
    means = [m for n in windows for m in (F.avg(f"error_{n}").alias(f"mean_{n}"), F.sqrt(F.avg(F.col(f"error_{n}") ** 2)).alias(f"rmse_{n}"))]
    found = returns.select("symbol", "trade_date", "log_return").withColumns(errors).groupBy("symbol").agg(F.count(f"error_{windows[0]}").alias("tests"), *means)
    lowest = F.array_min(F.array(*[f"rmse_{n}" for n in windows]))
    best = F.coalesce(*[F.when(F.col(f"rmse_{n}") <= lowest + TIE, n) for n in windows])
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"mean_{n}").alias("mean_error"), F.col(f"rmse_{n}").alias("rmse")) for n in windows]))
    rows = found.select("symbol", "tests", best.alias("best_days"), each.alias("of"))
    return rows.select(
        "symbol", "of.window_days", "tests", "of.mean_error", "of.rmse", F.coalesce(F.col("best_days") == F.col("of.window_days"), F.lit(False)).alias("best")
    )

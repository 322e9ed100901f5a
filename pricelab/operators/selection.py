"""Selections of the price table and the deduplicated bars every metric reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.functions.dates import DateLike, as_date
from pricelab.functions.symbols import normalize_symbol, normalize_symbols
from pricelab.schema import PRICE_COLUMNS

BAR_KEY = ("trade_date", "symbol")
BAR_FIELDS = ("open", "high", "low", "close", "volume")


def select_prices(
    prices: DataFrame,
    symbols: str | Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Stored rows of the requested symbols within an inclusive date range.

    Symbols are normalised on the driver so the comparison stays a plain
    equality or ``IN`` that reaches the Parquet scan as a pushed filter.
    """
    df = prices
    syms = normalize_symbols(symbols)
    if syms is not None:
        df = df.where(F.col("symbol").isin(syms))
    s, e = as_date(start), as_date(end)
    if s is not None:
        df = df.where(F.col("trade_date") >= F.lit(s))
    if e is not None:
        df = df.where(F.col("trade_date") <= F.lit(e))
    return df


def dedup_bars(prices: DataFrame) -> DataFrame:
    """One bar per (trade_date, symbol): the copy that sorts first by close
    (NULL last), then open, high, low and volume.

    Written as a ``min`` over a struct so it plans as a partial aggregate: the
    copies of a key are combined on the map side before any shuffle, however
    many copies one key has.
    """
    pick = F.min(
        F.struct(
            F.col("close").isNull().alias("close_missing"),
            *[F.col(c) for c in ("close", "open", "high", "low", "volume")],
        )
    ).alias("kept")
    return prices.groupBy(*BAR_KEY).agg(pick).select(
        "trade_date", "symbol", *[F.col(f"kept.{c}").alias(c) for c in BAR_FIELDS]
    )


def finite_closes(bars: DataFrame) -> DataFrame:
    """The same bars; a close that is NaN or infinite counts as missing."""
    return bars.withColumn("close", F.when(F.abs("close") < float("inf"), F.col("close")))


def price_bars(
    prices: DataFrame,
    symbols: str | Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Deduplicated bars of the selected symbols in range: the input of every
    return and drawdown metric.  The range is applied first."""
    return finite_closes(dedup_bars(select_prices(prices, symbols, start, end)))


def symbol_history(prices: DataFrame, symbol: str) -> DataFrame:
    """Every stored row of one symbol, repeats kept, in no particular order."""
    return prices.where(F.col("symbol") == normalize_symbol(symbol)).select(*PRICE_COLUMNS)


def symbol_period(prices: DataFrame, symbol: str, start: DateLike, end: DateLike) -> DataFrame:
    """Every stored row of one symbol within an inclusive range, by date."""
    return select_prices(prices, [symbol], start, end).select(*PRICE_COLUMNS).orderBy("trade_date")


def symbols_period(
    prices: DataFrame,
    symbols: str | Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Every stored row of a list of symbols within a range, by date then symbol.

    A symbol listed twice still yields each row once.
    """
    return select_prices(prices, symbols, start, end).select(*PRICE_COLUMNS).orderBy("trade_date", "symbol")


def open_close_span(
    prices: DataFrame,
    symbols: str | Iterable[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """One open and close per (trade_date, symbol) within a range, by date."""
    return (
        price_bars(prices, symbols, start, end)
        .select("trade_date", "symbol", "open", "close")
        .orderBy("trade_date", "symbol")
    )

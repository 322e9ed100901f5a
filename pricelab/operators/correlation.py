"""Pairwise Pearson correlation of daily returns, and the wide layouts.

A pair's correlation needs sums over the dates where both series have a
return.  Instead of joining every series to every other on each date, the
work is a blocked matrix product: each pool's sorted symbols are cut into
tiles, and every pair of tiles meets in one task as whole series, one row
each.  There they become dense date x symbol matrices, a block of dates at a
time, whose products are the sums of all their pairs, so the pairs themselves
are never shuffled.  A task never holds more than two tiles and their pairs, however many symbols there are.
Returns are whole hundredths, so every sum is an exact integer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.operators.returns import SYMBOL

BLOCK_DAYS = 256
TILE_SYMBOLS = 512
#: Cells of the whole matrix that a task gathers, on average.
TASK_CELLS = 500_000
POOL = "_pool"


def _dense(series: pd.DataFrame, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns by day from ``low`` to below ``high`` and series, 0 where there is none, and where there is one."""
    val, has = np.zeros((high - low, len(series))), np.zeros((high - low, len(series)))
    for i, (days, ks) in enumerate(zip(series["days"], series["ks"])):
        a, b = np.searchsorted(days, (low, high))
        val[days[a:b] - low, i], has[days[a:b] - low, i] = ks[a:b], 1.0
    return val, has


def _correlations(a: pd.DataFrame, b: pd.DataFrame, block_days: int) -> np.ndarray:
    """The correlation of every series of ``a`` with every one of ``b``, NaN where there is none."""
    n, sa, sb, saa, sbb, sab = np.zeros((6, len(a), len(b)))
    known = [d for d in (*a["days"], *b["days"]) if len(d)]
    first, last = min((d[0] for d in known), default=0), max((d[-1] for d in known), default=-1)
    for low in range(first, last + 1, block_days):
        val_a, has_a = _dense(a, low, low + block_days)
        val_b, has_b = (val_a, has_a) if b is a else _dense(b, low, low + block_days)
        n += has_a.T @ has_b
        sa += val_a.T @ has_b
        sb += has_a.T @ val_b
        saa += (val_a * val_a).T @ has_b
        sbb += has_a.T @ (val_b * val_b)
        sab += val_a.T @ val_b
    va, vb = n * saa - sa * sa, n * sbb - sb * sb
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (n * sab - sa * sb) / np.sqrt(va) / np.sqrt(vb)
    return np.where((n >= 2) & (va > 0) & (vb > 0), np.clip(ratio, -1.0, 1.0), np.nan)


def return_correlation(
    returns: DataFrame,
    pool: Sequence[str] = (),
    block_days: int = BLOCK_DAYS,
    tile_symbols: int = TILE_SYMBOLS,
    symbol_count: int | None = None,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Pearson correlation of returns for every ordered pair of symbols of a
    pool (diagonal included) over the dates where both have a return.

    Every symbol with at least one bar takes part.  NULL under two shared dates
    or when either side is constant on them.  Unrounded.

    With ``symbol_count``, the number of symbols of a single pool, there are as
    many tasks as pairs of tiles, so that no task sorts the series of many.
    ``keys`` are those of a series, as the rows are partitioned by.
    """
    pk = list(pool) if pool else [POOL]
    base = returns if pool else returns.withColumn(POOL, F.lit(0))
    # A symbol without any return has a series too, an empty one.
    day = F.when(F.col("k").isNotNull(), F.struct(F.unix_date("trade_date").alias("day"), "k"))
    series = base.groupBy(*dict.fromkeys([*pk, *keys])).agg(F.sort_array(F.collect_list(day)).alias("series"))
    by_pool = Window.partitionBy(*pk)
    place = [(F.row_number().over(by_pool.orderBy("symbol")) - 1).alias("_idx"), F.count(F.lit(1)).over(by_pool).alias("_cnt")]
    if pool:
        # Numbering the series themselves finds the rows of all pools once, not twice.
        numbered = series.select(*pk, "symbol", "series", *place)
    else:
        # Only names are numbered, so that no task has all series.
        numbered = series.join(base.select(*pk, "symbol").distinct().select(*pk, "symbol", *place), [*pk, "symbol"])
    tile = lambda n: F.floor(n / F.lit(tile_symbols)).cast("int")
    tiled = numbered.select(
        *pk, "symbol", F.col("series.day").alias("days"), F.col("series.k").alias("ks"), tile(F.col("_idx")).alias("_tile"),
        F.explode(F.sequence(F.lit(0), tile(F.col("_cnt") - 1))).alias("_other"),
    )
    meeting = tiled.select("*", F.least("_tile", "_other").alias("_ta"), F.greatest("_tile", "_other").alias("_tb"))

    if symbol_count is not None:
        tiles = max(1, math.ceil(symbol_count / tile_symbols))
        meeting = meeting.repartition(tiles * (tiles + 1) // 2, *pk, "_ta", "_tb")

    def correlate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("symbol")
        ta, tb = pdf["_ta"].iloc[0], pdf["_tb"].iloc[0]
        a = pdf[pdf["_tile"] == ta]
        b = a if ta == tb else pdf[pdf["_tile"] == tb]
        found = _correlations(a, b, block_days)
        x, y = np.repeat(a["symbol"].to_numpy(), len(b)), np.tile(b["symbol"].to_numpy(), len(a))
        found = found.ravel()
        if ta != tb:
            x, y, found = np.concatenate([x, y]), np.concatenate([y, x]), np.concatenate([found, found])
        out = {c: np.repeat(pdf[c].iloc[0], len(x)) for c in pk}
        return pd.DataFrame({**out, "symbol_a": x, "symbol_b": y, "correlation": found})

    schema = T.StructType(
        [*(base.schema[c] for c in pk), T.StructField("symbol_a", T.StringType()), T.StructField("symbol_b", T.StringType()), T.StructField("correlation", T.DoubleType())]
    )
    found = meeting.groupBy(*pk, "_ta", "_tb").applyInPandas(correlate, schema)
    # What has no correlation is NULL, not NaN.
    return found.select(*pool, "symbol_a", "symbol_b", F.nanvl("correlation", F.lit(None).cast("double")).alias("correlation"))


def _by_symbol(symbol: str, value: str, symbols: Sequence[str] | None, name: str) -> list[Column]:
    """One column per symbol of ``symbols``, in name order, or without them one map."""
    if symbols is None:
        return [F.map_from_entries(F.array_sort(F.collect_list(F.struct(symbol, value)))).alias(name)]
    return [F.max(F.when(F.col(symbol) == F.lit(s), F.col(value))).alias(s) for s in sorted(set(symbols))]


def returns_wide(returns: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Daily returns by date, without dates that have none: a column per symbol
    of ``symbols``, in name order, or a map ``returns`` from symbol to return when no
    symbols are named, as a table can't have a column for each of very many."""
    valid = returns.where(F.col("k").isNotNull())
    return valid.groupBy("trade_date").agg(*_by_symbol("symbol", "daily_return", symbols, "returns")).orderBy("trade_date")


def correlation_matrix(
    correlations: DataFrame, symbols: Sequence[str] | None = None, symbol_count: int | None = None
) -> DataFrame:
    """The pairwise correlations as a square table in name order: a row per
    symbol, and a column per symbol of ``symbols``, or a map ``correlations`` from
    symbol to correlation when no symbols are named.

    The matrix grows with the square of the symbols.  With ``symbol_count``, their
    number, so do the tasks, and each holds about ``TASK_CELLS`` cells."""
    cells = _by_symbol("symbol_b", "correlation", symbols, "correlations")
    rows = correlations.withColumnRenamed("symbol_a", "symbol")
    if symbol_count is None:
        return rows.groupBy("symbol").agg(*cells).orderBy("symbol")
    tasks = max(1, math.ceil(symbol_count**2 / TASK_CELLS))
    matrix = rows.repartition(tasks, "symbol").groupBy("symbol").agg(*cells)
    return matrix.repartitionByRange(tasks, "symbol").sortWithinPartitions("symbol")

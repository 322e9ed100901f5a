"""Running figures maintained as price rows and payloads stream in.

None of these uses a watermark: rows for old dates may arrive at any time and
must still count, so state is kept for every key.  Keys are small here
(symbol x month, arrival day x status, one record per symbol).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelab.sources import payloads as pl

_EPOCH = "1970-01-01"

MONTHLY_VOLUME_KEYS = ("symbol", "year", "month")
MONTHLY_VOLUME_SCHEMA = "symbol string, year int, month int, monthly_volume bigint"
STATUS_COUNT_KEYS = ("fetch_date", "status")
STATUS_COUNT_SCHEMA = "fetch_date date, status string, payloads bigint"
DRAWDOWN_KEYS = ("symbol",)
DRAWDOWN_SCHEMA = (
    "symbol string, latest_date date, latest_close double, running_peak double, "
    "drawdown_pct double, running_min_close double"
)
# Per symbol: each trading day seen (days since 1970-01-01) with the close of
# its bar (the lowest close among the day's copies, NULL only if all are NULL).
DRAWDOWN_STATE = "days array<int>, closes array<double>"
DAY_CLOSE_SCHEMA = "symbol string, day int, close double"


def monthly_volume_updates(prices: DataFrame) -> DataFrame:
    """A running exact sum of volume per symbol, year and month; in update
    mode each micro-batch emits the months it changed, late months included."""
    return prices.groupBy(
        "symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")
    ).agg(F.sum("volume").cast("bigint").alias("monthly_volume"))


def payload_status_updates(payloads: DataFrame) -> DataFrame:
    """A running count of distinct payloads per UTC arrival day and status;
    redelivered copies (a payload_seq seen before) count nothing."""
    fresh = payloads.dropDuplicates(["payload_seq"])
    return fresh.groupBy(
        F.to_date(F.col("fetched_at")).alias("fetch_date"),
        pl.payload_status(F.col("payload")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("payloads"))


def _update_drawdown():
    """The stateful step: fold new rows into the symbol's per-day closes and
    emit its figures.  Built as a closure so that it ships to the workers by
    value."""
    epoch = dt.date(1970, 1, 1)

    def run(key, batches, state: GroupState):
        if state.exists:
            old_days, old_closes = state.get
        else:
            old_days, old_closes = [], []
        old = np.array([np.nan if c is None else c for c in old_closes], dtype=np.float64)
        # Per day, the lowest non-NULL close (NaN stands for NULL), folded in
        # one Arrow batch at a time so a hot symbol holds one row per day.
        per_day = pd.Series(old, index=np.asarray(old_days, dtype=np.int64), dtype=np.float64)
        for pdf in batches:
            fresh = pd.Series(pdf["close"].to_numpy(dtype=np.float64), index=pdf["day"].to_numpy(dtype=np.int64))
            per_day = pd.concat([per_day, fresh]).groupby(level=0, sort=True).min()
        per_day = per_day.sort_index()
        days = per_day.index.to_numpy(dtype=np.int64)
        closes = per_day.to_numpy(dtype=np.float64)
        state.update((days.tolist(), [None if np.isnan(c) else float(c) for c in closes]))
        present = closes[~np.isnan(closes)]
        latest_close = closes[-1]
        peak = max(0.0, float(present.max())) if len(present) else 0.0
        low = float(present.min()) if len(present) else None
        if not np.isnan(latest_close) and peak > latest_close:
            drawdown = float(np.round((latest_close / peak - 1.0) * 100.0, 2)) + 0.0
        else:
            drawdown = 0.0
        yield pd.DataFrame(
            {
                "symbol": [key[0]],
                "latest_date": [epoch + dt.timedelta(days=int(days[-1]))],
                "latest_close": [None if np.isnan(latest_close) else float(latest_close)],
                "running_peak": [peak],
                "drawdown_pct": [drawdown],
                "running_min_close": [low],
            }
        )

    return run


def _combine_days():
    """Within each Arrow batch, one row per (symbol, day) with the lowest
    non-NULL close (NULL only if every copy is NULL): the map-side combine
    before rows are shuffled by symbol.  Batches are not gathered, so time and
    memory do not grow with the partition.
    Built as a closure so that it ships to the workers by value."""

    def run(batches):
        for pdf in batches:
            pdf = pdf.astype({"close": "float64"})
            yield pdf.groupby(["symbol", "day"], as_index=False, sort=False, dropna=False)["close"].min()

    return run


def running_drawdown_updates(prices: DataFrame) -> DataFrame:
    """Per symbol, the latest bar's date and close, the running peak (from 0),
    the drawdown below it and the lowest close, over every row seen so far.

    Bars are one per (trade_date, symbol), the lowest close winning (NULL
    last), so the state keeps each day's close: a late copy with a lower
    close revises that day, and every figure is recomputed from the days.
    """
    rows = prices.select("symbol", F.datediff(F.col("trade_date"), F.lit(_EPOCH).cast("date")).alias("day"), "close")
    # Copies of one day are combined where they land, so a hot symbol sends
    # at most one row per day and input partition to its stateful task.
    combined = rows.mapInPandas(_combine_days(), DAY_CLOSE_SCHEMA)
    return combined.groupBy("symbol").applyInPandasWithState(
        _update_drawdown(), DRAWDOWN_SCHEMA, DRAWDOWN_STATE, "update", GroupStateTimeout.NoTimeout
    )

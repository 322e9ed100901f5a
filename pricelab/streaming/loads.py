"""Streaming loads of the price table with first-arrival deduplication across
the whole stream.

A bar is loaded the first time its (trade_date, symbol) arrives; later bars
for that key are dropped, in the same micro-batch (the lowest payload_seq,
then pos, wins) or in any later one.  The keys already loaded are the state
of a stateful operator grouped by symbol and decade: a group remembers at most
ten years of trading days, so none grows with the length of the history, and a
micro-batch with long histories calls for few groups, each of which costs time
however few its bars.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelab.schema import PRICE_COLUMNS
from pricelab.sources import payloads as pl
from pricelab.sources.loading import clean_raw_bars_rows

LOADED_STATE = "days array<int>"
_EPOCH = "1970-01-01"
_OUT = "trade_date date, symbol string, open double, high double, low double, close double, volume bigint"


def _load_new_days(columns: list[str]):
    """The stateful step: keep, per trading day not loaded before, the bar
    with the lowest (payload_seq, pos), and remember the days loaded.

    Built as a closure so that it ships to the workers by value."""

    def run(key, batches, state: GroupState):
        loaded = np.asarray(state.get[0] if state.exists else [], dtype=np.int64)
        # The first arrival per day, folded in one Arrow batch at a time so a
        # key holds at most one row per day of its decade.
        pdf = None
        for part in batches:
            pdf = part if pdf is None else pd.concat([pdf, part], ignore_index=True)
            pdf = pdf.sort_values(["payload_seq", "pos"], kind="stable").drop_duplicates("day", keep="first")
        if pdf is None:
            return
        fresh = pdf[~np.isin(pdf["day"].to_numpy(dtype=np.int64), loaded)]
        if len(fresh):
            state.update((np.concatenate([loaded, fresh["day"].to_numpy(dtype=np.int64)]).tolist(),))
        yield fresh[columns]

    return run


def _first_per_day():
    """Within each Arrow batch, the first arrival (lowest payload_seq, then pos)
    of each (symbol, day): the map-side combine before bars are shuffled to the
    stateful step, so that few of a symbol's repeated deliveries travel to its
    task.  Batches are not gathered, so time and memory do not grow with the
    partition; the stateful step settles what is left.

    Built as a closure so that it ships to the workers by value."""

    def run(batches):
        for part in batches:
            yield part.sort_values(["payload_seq", "pos"], kind="stable").drop_duplicates(["symbol", "day"], keep="first")

    return run


def first_arrivals(bars: DataFrame) -> DataFrame:
    """Streaming bars (``payload_seq, pos, trade_date, symbol`` and prices)
    reduced to the first arrival of each (trade_date, symbol) over the whole
    stream.  Output mode append: a loaded bar is never revised.

    Checkpoints that remember days by year hold an int in their keys: Spark
    refuses to go on from them, where it would otherwise load bars again."""
    keyed = bars.withColumn("day", F.datediff(F.col("trade_date"), F.lit(_EPOCH).cast("date"))).withColumn(
        "decade", F.floor(F.year("trade_date") / F.lit(10)).cast("bigint")
    )
    combined = keyed.mapInPandas(_first_per_day(), keyed.schema)
    return combined.groupBy("symbol", "decade").applyInPandasWithState(
        _load_new_days(list(PRICE_COLUMNS)), _OUT, LOADED_STATE, "append", GroupStateTimeout.NoTimeout
    )


def load_raw_bars_stream(raw_bars: DataFrame) -> DataFrame:
    """A stream of flattened bars, cleaned (symbols, strict dates, delivered
    copies) and reduced to first arrivals: the rows to append."""
    return first_arrivals(clean_raw_bars_rows(raw_bars))


def ingest_payloads_stream(payloads: DataFrame) -> DataFrame:
    """A stream of landed payloads turned into the bars to append: faulty bars
    rejected, first arrivals kept.  A payload delivered again brings only bars
    whose days are loaded already, so payloads need no memory of their own."""
    return first_arrivals(pl.flatten_daily_payloads(payloads, deduplicate=False))


def quarantine_stream(payloads: DataFrame) -> DataFrame:
    """The faulty bars of a stream of landed payloads, as audited in batch.

    Copies of a payload have the same faulty bars, so only these are shuffled and
    remembered, not every payload."""
    return pl.audit_bars(payloads, deduplicate=False).dropDuplicates(["payload_seq", "pos"])

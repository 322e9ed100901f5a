"""Loading bars, rewriting the price table, and the streaming jobs run over
small rows built here, landed in chunks with a stop and a restart from the
same checkpoint between chunks."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from frames import frames_differ
from pricelab.operators import coverage
from pricelab.schema import PAYLOAD_SCHEMA, PRICE_SCHEMA, RAW_BAR_SCHEMA
from pricelab.sources import loading
from pricelab.streaming import loads, running, sinks

# Made up for the test: flattened bars with dirty dates and symbols, a
# delivered copy, a later fetch repeating a date with another close, NaN and
# negative prices.
RAW = [
    (1, 0, " aaa", "2024-01-03", 10.0, 11.0, 9.0, 10.5, 100),
    (1, 1, "AAA", "2024-01-02", 10.0, 11.0, 9.0, 10.0, 90),
    (1, 2, "aaa\t", "2024/01/01", 10.0, 11.0, 9.0, 9.0, 80),
    (1, 3, "AAA", "20231229", 10.0, 11.0, 9.0, 9.0, 80),
    (1, 4, "AAA", None, 10.0, 11.0, 9.0, 9.0, 80),
    (1, 5, "AAA", "2023-02-30", 10.0, 11.0, 9.0, 9.0, 80),
    (1, 6, "AAA", " 2023-12-28 ", -1.0, 11.0, 9.0, float("nan"), 70),
    (2, 0, "AAA", "2024-01-04", 10.0, 11.0, 9.0, 11.0, 110),
    (2, 1, "AAA", "2024-01-03", 20.0, 22.0, 18.0, 21.0, 100),
    (2, 1, "AAA", "2024-01-03", 20.0, 22.0, 18.0, 21.0, 100),
    (3, 0, "BBB", "2024-01-03", 5.0, 6.0, 4.0, None, 0),
    (3, 1, "BBB", "2024-01-03 00:00:00", 5.0, 6.0, 4.0, 5.5, 10),
]


def test_load_raw_bars_cleans_and_keeps_first_arrival(spark, scratch):
    raw = spark.createDataFrame(RAW, RAW_BAR_SCHEMA)
    target = os.path.join(scratch, "prices")
    report = loading.load_raw_bars(raw, target)
    assert report.status == "loaded" and report.rows_written == 5
    got = {(str(r.trade_date), r.symbol): (r.open, r.close, r.volume) for r in spark.read.parquet(target).collect()}
    assert got[("2024-01-03", "AAA")] == (10.0, 10.5, 100)
    assert got[("2024-01-04", "AAA")] == (10.0, 11.0, 110)
    assert got[("2024-01-03", "BBB")][1] is None
    assert np.isnan(got[("2023-12-28", "AAA")][1]) and got[("2023-12-28", "AAA")][0] == -1.0
    assert set(got) == {("2024-01-03", "AAA"), ("2024-01-02", "AAA"), ("2023-12-28", "AAA"),
                        ("2024-01-04", "AAA"), ("2024-01-03", "BBB")}
    # A second load appends without looking at stored rows.
    again = loading.load_raw_bars(raw, target)
    assert again.rows_written == 5 and spark.read.parquet(target).count() == 10


def test_empty_batch_is_refused(spark, scratch):
    raw = spark.createDataFrame([(1, 0, "AAA", "bad", 1.0, 1.0, 1.0, 1.0, 1)], RAW_BAR_SCHEMA)
    target = os.path.join(scratch, "prices")
    report = loading.load_raw_bars(raw, target)
    assert report.status == "refused_empty" and report.rows_written == 0
    assert not os.path.exists(target)
    empty = spark.createDataFrame([], PAYLOAD_SCHEMA)
    assert loading.ingest_payloads(empty, target).status == "refused_empty"


def test_duplicate_keys_flag_disagreeing_copies(spark):
    # Made up for the test: per day a different kind of repeat; NULL equals
    # NULL and NaN equals NaN, a NULL beside a value is a disagreement.
    d = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    nan = float("nan")
    rows = [
        (d(0), "AAA", 1.0, 2.0, 0.5, None, 10), (d(0), "AAA", 1.0, 2.0, 0.5, None, 10),
        (d(1), "AAA", 1.0, 2.0, 0.5, None, 10), (d(1), "AAA", 1.0, 2.0, 0.5, 1.5, 10),
        (d(2), "AAA", 1.0, 2.0, 0.5, nan, 10), (d(2), "AAA", 1.0, 2.0, 0.5, nan, 10),
        (d(3), "AAA", 1.0, 2.0, 0.5, 1.5, 10), (d(3), "AAA", 1.0, 2.0, 0.5, 1.5, 11),
        (d(4), "AAA", 1.0, 2.0, 0.5, 1.5, 10), (d(4), "AAA", 1.0, 2.0, 0.5, 1.6, 10),
        (d(4), "AAA", 1.0, 2.0, 0.5, 1.5, 10),
        (d(5), "AAA", 1.0, 2.0, 0.5, 1.5, 10),
    ]
    got = loading.duplicate_price_keys(spark.createDataFrame(rows, PRICE_SCHEMA))
    got = {r.trade_date: (r.rows, r.distinct_closes, r.has_null_close, r.conflicting) for r in got.collect()}

    def same(a, b):
        return a == b or (a is None and b is None) or (isinstance(a, float) and isinstance(b, float)
                                                       and np.isnan(a) and np.isnan(b))

    want = {}
    for day in sorted({r[0] for r in rows}):
        copies = [r for r in rows if r[0] == day]
        if len(copies) < 2:
            continue
        closes = [r[5] for r in copies if r[5] is not None]
        distinct = len({"nan" if np.isnan(c) else c for c in closes})
        clash = any(not same(a, b) for x in copies for y in copies for a, b in zip(x, y))
        want[day] = (len(copies), distinct, any(r[5] is None for r in copies), clash)
    assert got == want


def _prices_rows():
    """Made up for the test: repeated keys, a revised close, a NULL close, late
    (older) dates in later chunks."""
    d = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    chunk1 = [(d(i), "AAA", 1.0, 1.0, 1.0, 10.0 + i, 100) for i in range(5, 10)]
    chunk1 += [(d(3), "BBB", 1.0, 1.0, 1.0, None, 5)]
    chunk2 = [(d(i), "AAA", 1.0, 1.0, 1.0, 30.0 - i, 100) for i in range(0, 5)]  # late, older days
    chunk2 += [(d(9), "AAA", 1.0, 1.0, 1.0, 12.0, 7)]  # a revised close for the latest day
    chunk3 = [(d(2), "BBB", 1.0, 1.0, 1.0, 4.0, 5), (d(10), "AAA", 1.0, 1.0, 1.0, 16.0, 1)]
    chunk3 += [(d(9), "AAA", 1.0, 1.0, 1.0, 12.0, 7)]  # an exact repeat
    return [chunk1, chunk2, chunk3]


def _run_in_chunks(spark, scratch, chunks, schema, start):
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        start(stream).awaitTermination()


def test_stream_running_drawdown_with_restarts(spark, scratch):
    chunks = _prices_rows()
    target, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_in_chunks(spark, scratch, chunks, PRICE_SCHEMA,
                   lambda s: sinks.start_updates(running.running_drawdown_updates(s), target, ck))
    got = sinks.latest_values(spark, target, running.DRAWDOWN_KEYS, running.DRAWDOWN_SCHEMA).toPandas()
    allrows = pd.DataFrame([r for c in chunks for r in c], columns=[f.name for f in PRICE_SCHEMA.fields])
    out = []
    for sym, g in allrows.groupby("symbol"):
        per_day = g.groupby("trade_date")["close"].min().sort_index()
        latest = per_day.iloc[-1]
        peak = max(0.0, per_day.max()) if per_day.notna().any() else 0.0
        pct = round((latest / peak - 1) * 100, 2) + 0.0 if pd.notna(latest) and peak > latest else 0.0
        low = per_day.min() if per_day.notna().any() else None
        out.append((sym, per_day.index[-1], latest if pd.notna(latest) else None, peak, pct, low))
    want = pd.DataFrame(out, columns=["symbol", "latest_date", "latest_close", "running_peak", "drawdown_pct",
                                      "running_min_close"])
    assert frames_differ(got, want) is None, frames_differ(got, want)


def test_day_combine_keeps_lowest_close_per_day():
    # Made up for the test: a day whose copies are all NULL, a day with a NULL
    # and a real close, and days that come in both Arrow batches.
    first = pd.DataFrame({"symbol": ["AAA", "AAA", "AAA", "BBB", "BBB"],
                          "day": np.array([1, 1, 2, 1, 3], dtype=np.int32),
                          "close": [5.0, 4.0, None, None, None]})
    second = pd.DataFrame({"symbol": ["AAA", "AAA", "BBB"],
                           "day": np.array([1, 2, 3], dtype=np.int32),
                           "close": [6.0, 7.0, 2.0]})
    made = list(running._combine_days()(iter([first, second])))
    assert len(made) == 2
    for rows, got in zip((first, second), made):
        want = {}
        for sym, day, close in rows.itertuples(index=False):
            seen = want.get((sym, day))
            if close is None or np.isnan(close):
                want.setdefault((sym, day), None)
            elif seen is None or close < seen:
                want[(sym, day)] = close
        assert len(got) == len(want)
        for sym, day, close in got.itertuples(index=False):
            expected = want[(sym, int(day))]
            assert (np.isnan(close) and expected is None) or close == expected


def test_first_arrival_combine_keeps_lowest_seq_and_pos():
    # Made up for the test: a day delivered by a later payload first, then by
    # an earlier one in the next Arrow batch, and a copy of one (seq, pos).
    cols = ["payload_seq", "pos", "symbol", "day", "close"]
    first = pd.DataFrame([(5, 0, "AAA", 1, 50.0), (5, 1, "AAA", 2, 51.0), (2, 3, "BBB", 1, 7.0)], columns=cols)
    second = pd.DataFrame([(3, 4, "AAA", 1, 30.0), (3, 2, "AAA", 1, 32.0), (2, 3, "BBB", 1, 7.0)], columns=cols)
    made = list(loads._first_per_day()(iter([first, second])))
    assert len(made) == 2
    for rows, got in zip((first, second), made):
        want = {}
        for seq, pos, sym, day, close in rows.itertuples(index=False):
            if (sym, day) not in want or (seq, pos) < want[(sym, day)][:2]:
                want[(sym, day)] = (seq, pos, close)
        assert len(got) == len(want)
        assert {(r.symbol, r.day): (r.payload_seq, r.pos, r.close) for r in got.itertuples()} == want


def test_stream_monthly_volume_counts_late_rows(spark, scratch):
    chunks = _prices_rows()
    target, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_in_chunks(spark, scratch, chunks, PRICE_SCHEMA,
                   lambda s: sinks.start_updates(running.monthly_volume_updates(s), target, ck))
    got = sinks.latest_values(spark, target, running.MONTHLY_VOLUME_KEYS, running.MONTHLY_VOLUME_SCHEMA)
    total = {r.symbol: r.monthly_volume for r in got.collect()}
    allrows = [r for c in chunks for r in c]
    assert total == {s: sum(r[6] for r in allrows if r[1] == s) for s in ("AAA", "BBB")}


def test_stream_load_raw_bars_first_arrival_across_restarts(spark, scratch):
    chunks = [RAW[:7], RAW[7:10], RAW[10:] + RAW[:2]]  # the last chunk redelivers early bars
    target, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _run_in_chunks(spark, scratch, chunks, RAW_BAR_SCHEMA,
                   lambda s: sinks.start_append(loads.load_raw_bars_stream(s), target, ck))
    got = spark.read.schema(PRICE_SCHEMA).parquet(target)
    batch = loading.clean_raw_bars(spark.createDataFrame(RAW, RAW_BAR_SCHEMA))
    assert frames_differ(got.toPandas(), batch.select(*got.columns).toPandas()) is None


def test_years_of_a_decade_share_one_state(spark, scratch):
    rows = [(1, y, "AAA", f"{y}-03-02", 1.0, 1.0, 1.0, float(y), 1) for y in range(2018, 2025)]
    spark.createDataFrame(rows + rows[:3], RAW_BAR_SCHEMA).write.parquet(f"{scratch}/landing")
    bars = spark.readStream.schema(RAW_BAR_SCHEMA).parquet(f"{scratch}/landing")
    query = sinks.start_append(loads.load_raw_bars_stream(bars), f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress]
    assert max(states) == 2 and spark.read.parquet(f"{scratch}/out").count() == len(rows)


def test_quarantine_remembers_faulty_bars_only(spark, scratch):
    # Made up for the test: a payload with one faulty bar of two, delivered again after a restart, and sound ones.
    bar = '{"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}'
    body = lambda day: f'{{"Time Series (Daily)": {{"2024-01-02": {bar}, "{day}": {bar}}}}}'
    at = dt.datetime(2024, 1, 5)
    chunks = [[(i, "AAA", at, body("2024-02-31" if i == 3 else "2024-01-03")) for i in part] for part in (range(6), (3, 7))]
    queries = []
    def start(stream):
        queries.append(sinks.start_append(loads.quarantine_stream(stream), f"{scratch}/out", f"{scratch}/ck"))
        return queries[-1]
    _run_in_chunks(spark, scratch, chunks, PAYLOAD_SCHEMA, start)
    got = spark.read.parquet(f"{scratch}/out").select("payload_seq", "pos", "issue").collect()
    assert [tuple(r) for r in got] == [(3, 1, "bad_date")]
    assert max(p["stateOperators"][0]["numRowsTotal"] for q in queries for p in q.recentProgress) == 1


def test_fetches_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    bars = loading.clean_raw_bars_rows(spark.createDataFrame(RAW, RAW_BAR_SCHEMA))
    want = coverage.fetch_scale_audit(bars)
    monkeypatch.setattr(coverage, "TASK_BARS", 1)
    got = coverage.fetch_scale_audit(bars, 37)
    assert got.rdd.getNumPartitions() == 37
    assert frames_differ(got.toPandas(), want.toPandas()) is None

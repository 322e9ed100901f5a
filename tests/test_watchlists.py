"""Watchlist requests on rows built here: symbol normalisation, repeats,
NULL elements, unknown symbols, empty lists and reversed or open ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pricelab.operators import distribution as dist
from pricelab.operators import returns as ret
from pricelab.plans import jobs, risk
from pricelab.plans import watchlists as wl
from pricelab.schema import PRICE_SCHEMA, WATCHLIST_SCHEMA

D = dt.date
TS = dt.datetime(2024, 1, 1, 12, 0)

# Made up for the test: request lists as typed by users.
LISTS = [
    (1, [" aaa", "BBB", "Aaa\t", None, "ZZZ"], D(2024, 1, 2), D(2024, 1, 5), TS),
    (2, ["bbb"], D(2024, 1, 6), D(2024, 1, 2), TS),  # reversed range
    (3, [], D(2024, 1, 1), None, TS),  # empty list
    (4, ["BBB", "aaa"], D(2024, 1, 3), None, TS),  # open end
]


def _prices(spark):
    rows = []
    for i in range(10):
        day = D(2024, 1, 1) + dt.timedelta(days=i)
        rows.append((day, "AAA", 1.0, 1.0, 1.0, 10.0 + i, 100))
        rows.append((day, "BBB", 1.0, 1.0, 1.0, 20.0 - i, 200))
    rows.append((D(2024, 1, 3), "AAA", 1.0, 1.0, 1.0, 12.0, 100))  # a stored repeat
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def test_requests_are_normalised(spark):
    req = wl.watchlist_requests(spark.createDataFrame(LISTS, WATCHLIST_SCHEMA))
    got = sorted((r.list_id, r.list_pos, r.symbol) for r in req.collect())
    assert got == [(1, 0, "AAA"), (1, 1, "BBB"), (1, 2, "ZZZ"), (4, 0, "BBB"), (4, 1, "AAA")]


def test_request_bars_follow_each_range(spark):
    req = wl.watchlist_requests(spark.createDataFrame(LISTS, WATCHLIST_SCHEMA))
    bars = wl.request_bars(req, _prices(spark))
    got = {}
    for r in bars.collect():
        got.setdefault((r.list_id, r.symbol), []).append(r.trade_date)
    assert sorted(got) == [(1, "AAA"), (1, "BBB"), (4, "AAA"), (4, "BBB")]
    assert sorted(got[(1, "AAA")]) == [D(2024, 1, d) for d in range(2, 6)]
    assert sorted(got[(4, "BBB")]) == [D(2024, 1, d) for d in range(3, 11)]


def test_shares_of_a_popular_symbol_change_no_row(spark):
    lists = [(i, ["AAA"], D(2024, 1, 1 + i % 5), None, TS) for i in range(40)]
    req = wl.watchlist_requests(spark.createDataFrame(lists, WATCHLIST_SCHEMA))
    rows = _prices(spark).select("trade_date", "symbol", "close")
    whole, shared = (sorted(wl.rows_in_requests(req, rows, share_requests=n).collect()) for n in (1000, 3))
    assert whole == shared and len(whole) == sum(11 - i % 5 - (i % 5 > 2) for i in range(40))


def test_request_stats_keep_unknown_symbols(spark):
    req = wl.watchlist_requests(spark.createDataFrame(LISTS, WATCHLIST_SCHEMA))
    returns = ret.with_returns(wl.request_bars(req, _prices(spark)), wl.REQUEST)
    stats = dist.return_stats(returns, wl.REQUEST)
    out = req.select("list_id", "list_pos", "symbol").join(stats, list(wl.REQUEST), "left")
    rows = {(r.list_id, r.symbol): r for r in out.collect()}
    assert rows[(1, "ZZZ")].mean_return is None
    assert rows[(1, "AAA")].min_return is not None
    assert len(rows) == 5


def test_refused_ranges(spark):
    refused = wl.refused_snapshot_requests(spark.createDataFrame(LISTS, WATCHLIST_SCHEMA))
    assert sorted(r.list_id for r in refused.collect()) == [1, 2]


def test_previous_closes_stay_within_each_range(spark, sf_small):
    prices, requests = jobs._prices(spark, sf_small), jobs._requests(spark, sf_small)
    closes = wl.request_closes(requests, prices)
    want = wl.request_bars(requests, prices).withColumn("previous_close", F.lag("close").over(ret.series_window(wl.REQUEST)))
    assert closes.count() > 0 and closes.exceptAll(want.select(closes.columns)).count() == want.select(closes.columns).exceptAll(closes).count() == 0


def test_series_of_requests_stay_where_the_join_puts_them(spark):
    """Windows and aggregates of a request's series add no shuffle to those of the join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bars = wl.request_bars(wl.watchlist_requests(spark.createDataFrame(LISTS, WATCHLIST_SCHEMA)), _prices(spark))
        shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        assert shuffles(risk.risk_table(bars, wl.SERIES)) == shuffles(bars) > 0
        returns = ret.with_returns(bars, wl.SERIES)
        assert shuffles(dist.return_quantiles(returns, wl.SERIES)) == shuffles(bars)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("block_bars", [1, 4, 64])
def test_risk_tables_of_requests_need_no_sorted_bars(spark, monkeypatch, block_bars):
    """What a bar's series held so far comes out as if each request's bars had been put in order."""
    monkeypatch.setattr(wl, "BLOCK_BARS", block_bars)
    rng = random.Random(5)
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(150)]
    # Made up for the test: missing days, closes without a value or of 0, and ranges that begin and end anywhere.
    rows = [(day, s, 1.0, 1.0, 1.0, rng.choice([None, 0.0, *[float(rng.randint(1, 99))] * 8]), 100) for s in ("AAA", "BBB") for day in days if rng.random() < 0.8]
    ranges = [sorted(rng.choices(days, k=2)) for _ in range(40)]
    lists = [(i, ["AAA", "BBB"], start, end if i % 5 else None, TS) for i, (start, end) in enumerate(ranges)]
    requests = wl.watchlist_requests(spark.createDataFrame(lists, WATCHLIST_SCHEMA))
    prices = spark.createDataFrame(rows, PRICE_SCHEMA)
    want = risk.risk_table(wl.request_bars(requests, prices), wl.SERIES)
    got = risk.risk_table(wl.request_bars(requests, prices, running=True), wl.SERIES, known=True)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_risk_panel_sorts_nothing_after_its_join(spark, sf_small):
    plan = jobs.watchlist_risk_panel(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    after = plan[: plan.index("Join")]
    assert "Sort" not in after and "Window" not in after and "Exchange" not in after

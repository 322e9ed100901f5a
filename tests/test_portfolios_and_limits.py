"""Portfolios, loss limits, period bars, gaps and the refresh of the price
table: values worked out by hand, optimality, and laws.  All bars are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math

import numpy as np
import pandas as pd
import pytest

from frames import frames_differ
from pricelab.operators import coverage, limits, periods
from pricelab.operators.returns import with_exact_returns
from pricelab.plans import jobs
from pricelab.schema import PRICE_SCHEMA
from pricelab.sources import loading

NAN, INF = float("nan"), float("inf")


def day(n: int) -> dt.date:
    return dt.date(2024, 12, 23) + dt.timedelta(n)


def prices(spark, rows):
    """Bars of (day number, symbol, close, volume)."""
    made = [(day(n), s, c, c, c, c, v) for n, s, c, v in rows]
    return spark.createDataFrame(made, PRICE_SCHEMA).repartition(3)


def request_returns(spark, series):
    """Unrounded returns of (list_id, symbol, closes by day)."""
    rows = [(i, day(n), s, c) for i, s, closes in series for n, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "list_id bigint, trade_date date, symbol string, close double")
    return with_exact_returns(bars, ("list_id", "symbol"))


def test_exact_returns_need_two_sound_closes(spark):
    closes = [100.0, 100.1, None, 100.0, 0.0, 5.0, INF, 5.0, 10.0, NAN, -1.0]
    got = [r.log_return for r in request_returns(spark, [(1, "A", closes)]).orderBy("trade_date").collect()]
    assert [i for i, r in enumerate(got) if r is not None] == [1, 8]
    assert got[1] == pytest.approx(math.log(1.001)) and got[8] == pytest.approx(math.log(2))


def test_unrounded_daily_returns_keep_small_moves(spark, sf_small):
    exact = jobs.daily_log_return(spark, sf_small, return_decimals=None).toPandas()
    rounded = jobs.daily_log_return(spark, sf_small).toPandas()
    both = exact.merge(rounded, on=["trade_date", "symbol"]).dropna(subset=["daily_return_x", "daily_return_y"])
    assert (both["daily_return_x"].round(2) - both["daily_return_y"]).abs().max() < 1e-9 + 0.01 * 1e-6
    assert ((both["daily_return_x"] != 0) & (both["daily_return_y"] == 0)).sum() > 0
    four = jobs.daily_log_return(spark, sf_small, return_decimals=4).toPandas()["daily_return"].dropna()
    assert (four * 1e4 - (four * 1e4).round()).abs().max() < 1e-6


def test_risk_shares_add_up(spark, sf_mid):
    got = jobs.watchlist_risk_shares(spark, sf_mid).toPandas()
    sums = got.dropna(subset=["risk_share"]).groupby("list_id")["risk_share"].sum()
    assert len(sums) > 10 and (sums - 1).abs().max() < 1e-9
    assert (got.groupby("list_id")["list_pos"].max() + 1 == got.groupby("list_id").size()).all()


def lowest_by_search(c):
    """The lowest variance over all sets of symbols, each solved as if weights could be negative."""
    best = INF
    for k in range(1, len(c) + 1):
        for held in itertools.combinations(range(len(c)), k):
            x = np.linalg.lstsq(c[np.ix_(held, held)], np.ones(k), rcond=None)[0]
            if (x > -1e-9).all() and x.sum() > 0:
                w = np.maximum(x, 0) / np.maximum(x, 0).sum()
                best = min(best, w @ c[np.ix_(held, held)] @ w)
    return best


def test_min_variance_of_stored_requests(spark, sf_mid):
    got = jobs.watchlist_min_variance_weights(spark, sf_mid).toPandas()
    returns = jobs._request_exact_returns(spark, sf_mid, jobs._requests(spark, sf_mid)).toPandas().dropna(subset=["simple_return"])
    rows, wanted = dict(list(got.groupby("list_id"))), 0
    for list_id, part in returns.groupby("list_id"):
        table = part.pivot(index="trade_date", columns="symbol", values="simple_return")
        table = table.loc[:, (table.count() >= 0.9 * len(table)) & (table.min() < table.max())].fillna(0)
        if not table.shape[1] or len(table) <= table.shape[1]:
            assert list_id not in rows
            continue
        wanted += 1
        mine = rows[list_id].set_index("symbol").loc[table.columns]
        c = np.atleast_2d(np.cov(table.to_numpy(), rowvar=False))
        w = mine["weight"].to_numpy()
        assert len(mine) == len(rows[list_id]) and (w >= 0).all() and w.sum() == pytest.approx(1, abs=1e-6)
        assert mine["min_variance"].iloc[0] == pytest.approx(w @ c @ w, rel=1e-6)
        assert mine["equal_variance"].iloc[0] == pytest.approx(c.mean(), rel=1e-6)
        assert w @ c @ w - (c @ w).min() <= 1e-3 * (w @ c @ w)
    assert wanted == len(rows) > 10


def test_moving_quantile_equals_sorting_each_window():
    rng = np.random.default_rng(1)
    values = np.round(rng.normal(size=400), 1)
    for window, q in ((1, 0.5), (5, 0.01), (60, 0.3), (252, 0.01), (400, 1.0), (401, 0.5)):
        want = [np.quantile(values[i : i + window], q) for i in range(len(values) - window + 1)]
        np.testing.assert_allclose(limits.moving_quantile(values, window, q), want, atol=1e-12)


def test_loss_limit_of_short_and_breached_series(spark):
    closes = [100.0, 101.0, 102.0, 101.5, 50.0, 51.0]
    got = {r.symbol: r for r in limits.loss_limit_backtest(request_returns(spark, [(1, "A", closes), (1, "B", [1.0, 2.0]), (1, "C", [None])]), 3, 0.0).collect()}
    r = np.diff(np.log(closes))
    assert (got["A"].tested_days, got["A"].breaches, got["A"].breach_rate) == (2, 1, 0.5)
    assert got["A"].worst_excess == pytest.approx(r[2] - r[3]) and got["A"].next_limit == pytest.approx(r[3])
    for s in "BC":
        assert tuple(got[s])[1:] == (0, 0, None, None, None)


def test_weeks_run_across_the_end_of_a_year(spark):
    """23 December 2024 is a Monday, so is the 30th; its week ends on 5 January."""
    rows = [(0, "A", None, 1), (1, "A", 10.0, 2), (4, "A", NAN, 3), (7, "A", 8.0, 4), (10, "A", 12.0, 5), (14, "A", None, 6)]
    got = [tuple(r) for r in periods.period_bars(prices(spark, rows), "week").orderBy("period_start").collect()]
    assert got == [
        ("A", day(0), 10.0, 10.0, 10.0, 10.0, 6, 3, None),
        ("A", day(7), 8.0, 12.0, 8.0, 12.0, 9, 2, pytest.approx(math.log(1.2))),
        ("A", day(14), None, None, None, None, 6, 1, None),
    ]
    starts = {p: [str(r.period_start) for r in periods.period_bars(prices(spark, rows), p).orderBy("period_start").collect()] for p in ("month", "quarter", "year")}
    assert starts == {"month": ["2024-12-01", "2025-01-01"], "quarter": ["2024-10-01", "2025-01-01"], "year": ["2024-01-01", "2025-01-01"]}
    with pytest.raises(ValueError):
        periods.period_bars(prices(spark, rows), "day")


def test_gaps_in_a_small_market(spark):
    """The market is open on days 0, 1, 2, 3, 7, 8 and 9, thanks to M."""
    rows = [(n, "M", 1.0, 1) for n in (0, 1, 2, 3, 7, 8, 9)]
    rows += [(1, "A", 0.0, 1), (2, "A", 5.0, 1), (2, "A", None, 1), (8, "A", 5.0, 1), (9, "A", NAN, 1), (0, "N", None, 1), (7, "N", INF, 1), (8, "B", 1.0, 1)]
    got = sorted(tuple(r) for r in coverage.price_gaps(prices(spark, rows)).collect())
    assert got == [("A", day(1), day(1), 1, 1), ("A", day(3), day(7), 2, 0), ("A", day(9), day(9), 1, 1), ("N", day(0), day(7), 5, 2)]


SERIES = "Time Series (Daily)"


def body(bars):
    """A made-up response: closes by day number; None leaves the close out."""
    entry = lambda c: {"1. open": "1", "2. high": "2", "3. low": "1", **({} if c is None else {"4. close": str(c)}), "5. volume": "9"}
    return json.dumps({SERIES: {str(day(n)): entry(c) for n, c in bars}})


def test_later_fetches_correct_stored_bars(spark, scratch):
    landed = [(1, " a", body([(0, 10), (1, 11), (2, 12)])), (3, "A", body([(1, 21), (2, None)])), (2, "A", body([(1, 31), (3, None)])), (3, "A", body([(1, 21), (2, None)])), (4, "A", "rate limit")]
    landed = spark.createDataFrame(landed, "payload_seq bigint, symbol string, payload string")
    stored = prices(spark, [(0, "A", 5.0, 1), (3, "A", 7.0, 1), (3, "A", 6.0, 2), (3, "A", NAN, 3), (5, "B", None, 4), (5, "B", NAN, 5)])
    report = loading.refresh_price_table(landed, stored, f"{scratch}/one", f"{scratch}/faults")
    one = spark.read.parquet(f"{scratch}/one")
    got = {(r.trade_date, r.symbol): r for r in one.collect()}
    assert {k: v.close for k, v in got.items() if k[1] == "A"} == {(day(0), "A"): 10, (day(1), "A"): 21, (day(2), "A"): 12, (day(3), "A"): 6}
    assert got[day(3), "A"].volume == 2 and math.isnan(got[day(5), "B"].close)
    assert (report.status, report.rows_written, report.details["payloads"]) == ("refreshed", 5, {"ok": 3, "malformed": 1})
    assert spark.read.parquet(f"{scratch}/faults").count() == 2
    loading.refresh_price_table(landed, one, f"{scratch}/two")
    assert frames_differ(spark.read.parquet(f"{scratch}/two").toPandas(), one.toPandas()) is None
    report = loading.refresh_price_table(landed.where("payload_seq = 4"), stored, f"{scratch}/three")
    assert report.status == "nothing_new" and "no payload" in str(report) and report.rows_written == 3

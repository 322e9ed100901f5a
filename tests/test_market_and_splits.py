"""Market exposure, diversifiers, splits, volatility forecasts and stale
reports: values worked out by hand, plain versions and laws.  All bars are made up."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import frames_differ
from pricelab.operators import forecasts, splits
from pricelab.operators.returns import with_exact_returns
from pricelab.plans import jobs, watchlists
from pricelab.schema import PRICE_SCHEMA
from pricelab.sources.tables import read_table

NAN = float("nan")


def day(n: int) -> dt.date:
    return dt.date(2024, 3, 4) + dt.timedelta(n)


def prices(spark, rows):
    """Bars of (day number, symbol, close, volume)."""
    made = [(day(n), s, 1.0 if c is None else c, 8.0, 2.0, c, v) for n, s, c, v in rows]
    return spark.createDataFrame(made, PRICE_SCHEMA).repartition(3)


def test_prices_before_a_split_are_restated(spark):
    """A splits 2 for 1 on day 2 and merges 1 for 10 on day 5; day 3 has no close."""
    closes = [(0, 100.0, 10), (1, 104.0, 11), (2, 51.0, 24), (2, 60.0, 99), (3, None, 7), (4, NAN, 7), (5, 500.0, 3), (6, 350.0, 3)]
    table = prices(spark, [(n, "A", c, v) for n, c, v in closes] + [(0, "B", 3.0, 2**60), (1, "C", 0.0, 1), (2, "C", 5.0, 1)])
    once = splits.split_adjusted(table)
    a = {(r.trade_date - day(0)).days: r for r in once.where("symbol = 'A'").collect()}
    assert [a[n].split_factor for n in range(7)] == [1, 1, 2, 1, 1, 0.1, 1]
    assert [a[n].close for n in range(7)] == [pytest.approx(500), pytest.approx(520), pytest.approx(510), None, None, 500, 350]
    assert [a[n].volume for n in range(7)] == [2, 2, 2, 1, 1, 3, 3] and a[3].high == pytest.approx(80)
    others = once.where("symbol != 'A'").orderBy("symbol", "trade_date").collect()
    assert [(r.close, r.volume, r.split_factor) for r in others] == [(3.0, 2**60, 1.0), (0.0, 1, 1.0), (5.0, 1, 1.0)]
    again = splits.split_adjusted(once.select(*table.columns)).drop("split_factor")
    assert frames_differ(again.toPandas(), once.drop("split_factor").toPandas()) is None
    assert splits.split_adjusted(table.limit(0)).count() == 0


def test_forecasts_face_the_same_tests(spark):
    rng = np.random.default_rng(4)
    r = rng.normal(size=40) * np.linspace(0.01, 0.05, 40)
    rows = [("A", day(2 * n), float(v)) for n, v in enumerate(r)] + [("A", day(2 * n + 1), None) for n in range(40)] + [("B", day(0), None), ("C", day(0), 0.1)]
    table = spark.createDataFrame(rows, "symbol string, trade_date date, log_return double").repartition(3)
    got = {(x.symbol, x.window_days): x for x in forecasts.volatility_window_backtest(table, (9, 4), 5).collect()}
    errors = {n: np.array([r[i - n + 1 : i + 1].std(ddof=1) - r[i + 1 : i + 6].std(ddof=1) for i in range(8, 35)]) for n in (4, 9)}
    rmse = {n: math.sqrt((e**2).mean()) for n, e in errors.items()}
    for n in (4, 9):
        assert tuple(got["A", n])[2:] == (27, pytest.approx(errors[n].mean()), pytest.approx(rmse[n]), rmse[n] == min(rmse.values()))
        assert tuple(got["B", n])[2:] == tuple(got["C", n])[2:] == (0, None, None, False)
    steady = table.where("symbol = 'A'").withColumn("log_return", F.lit(0.25))
    assert [(x.window_days, x.best) for x in forecasts.volatility_window_backtest(steady, (9, 4), 5).orderBy("window_days").collect()] == [(4, True), (9, False)]


def test_stale_reports_by_comparing_both_tables(spark, sf_mid):
    """The table before and after a refresh, compared in pandas over the stored requests."""
    key, value = ["trade_date", "symbol"], ["open", "high", "low", "close", "volume"]
    before, after = jobs.dedup_price_table(spark, sf_mid).toPandas(), jobs.refresh_price_table(spark, sf_mid).toPandas()
    both = after.merge(before, on=key, how="left", suffixes=("", "_old"), indicator="found")
    both["is_new"] = both["found"] == "left_only"
    same = np.logical_and.reduce([(both[c] == both[f"{c}_old"]) | (both[c].isna() & both[f"{c}_old"].isna()) for c in value])
    changed = both[both["is_new"] | ~same]
    want = []
    for list_id, part in watchlists.watchlist_requests(read_table(spark, sf_mid, "watchlists")).toPandas().groupby("list_id"):
        start, end = part["start_date"].iloc[0], part["end_date"].iloc[0]
        rows = changed[changed["symbol"].isin(part["symbol"]) & (changed["trade_date"] >= start)]
        rows = rows if pd.isna(end) else rows[rows["trade_date"] <= end]
        if len(rows):
            want.append((list_id, int(rows["is_new"].sum()), int((~rows["is_new"]).sum()), rows["symbol"].nunique(), rows["trade_date"].min()))
    got = jobs.watchlist_stale_reports(spark, sf_mid).toPandas()
    assert len(want) > 3 and frames_differ(got, pd.DataFrame(want, columns=got.columns)) is None

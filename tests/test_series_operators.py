"""Return, drawdown, volatility, distribution and correlation operators on
small price rows built here, against direct NumPy / pandas computations.

The rows include repeated keys with a revised close, NULL and zero closes,
a constant series, a series of one bar and gaps in dates."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from pricelab.operators import correlation as corr
from pricelab.operators import distribution as dist
from pricelab.operators import drawdown as dd
from pricelab.operators import returns as ret
from pricelab.operators import selection as sel
from pricelab.operators import volatility as vol
from pricelab.schema import PRICE_SCHEMA

DAY0 = dt.date(2020, 1, 1)


def _made_up_rows(seed: int = 7) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for sym, n, drift in (("AAA", 260, 0.0005), ("BBB", 240, -0.0003), ("CCC", 150, 0.0)):
        price = 50.0
        for i in range(n):
            if sym != "CCC":
                price = max(0.5, price * math.exp(drift + rng.normal(0, 0.02)))
            day = DAY0 + dt.timedelta(days=i + (i // 5) * 2)  # weekdays-like gaps
            close = round(price, 2)
            if sym == "AAA" and i in (30, 31):
                close = None
            if sym == "BBB" and i == 50:
                close = 0.0
            rows.append((day, sym, close, close, close, close, 1000 + i))
            if i % 37 == 0:
                rows.append((day, sym, close, close, close, None if close is None else close + 1.0, 1))
    rows.append((DAY0, "DDD", 10.0, 10.0, 10.0, 10.0, 5))
    return rows


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame(_made_up_rows(), PRICE_SCHEMA)


@pytest.fixture(scope="module")
def bars_pd():
    pdf = pd.DataFrame(_made_up_rows(), columns=[f.name for f in PRICE_SCHEMA.fields])
    pdf["_null"] = pdf["close"].isna()
    pdf = pdf.sort_values(["trade_date", "symbol", "_null", "close", "open", "high", "low", "volume"])
    return pdf.drop_duplicates(["trade_date", "symbol"]).drop(columns="_null").sort_values(["symbol", "trade_date"])


def _returns_pd(bars: pd.DataFrame) -> pd.DataFrame:
    out = []
    for sym, g in bars.groupby("symbol"):
        g = g.sort_values("trade_date").copy()
        prev = g["close"].shift(1)
        ok = (g["close"] != 0) & (prev != 0) & g["close"].notna() & prev.notna()
        lr = np.where(ok, np.log(g["close"].where(ok, 1.0) / prev.where(ok, 1.0)), np.nan)
        g["daily_return"] = np.where(ok, np.round(lr, 2), np.nan)
        out.append(g)
    return pd.concat(out)


@pytest.fixture(scope="module")
def returns(prices):
    return ret.with_returns(sel.price_bars(prices))


@pytest.fixture(scope="module")
def returns_pd(bars_pd):
    return _returns_pd(bars_pd)


def test_dedup_and_returns(returns, returns_pd):
    got = returns.select("trade_date", "symbol", "close", "daily_return").toPandas()
    merged = got.merge(returns_pd, on=["trade_date", "symbol"], suffixes=("", "_want"))
    assert len(merged) == len(returns_pd) == len(got)
    assert np.allclose(merged["close"], merged["close_want"], equal_nan=True)
    assert np.allclose(merged["daily_return"], merged["daily_return_want"], equal_nan=True)


def test_running_and_episode(returns, returns_pd):
    got = ret.with_running(returns).toPandas()
    ep = dd.drawdown_episodes(ret.with_running(returns)).toPandas().set_index("symbol")
    for sym, g in returns_pd.groupby("symbol"):
        g = g.sort_values("trade_date")
        peak = np.maximum(g["close"].fillna(-np.inf).cummax().to_numpy(), 0.0)
        mine = got[got.symbol == sym].sort_values("trade_date")
        assert np.allclose(mine["running_peak"], peak)
        c = g["close"].to_numpy()
        pct = np.where((peak > c) & ~np.isnan(c), np.round((c / np.where(peak > 0, peak, 1) - 1) * 100, 2), 0.0)
        assert np.allclose(mine["drawdown_pct"], pct)
        t = int(np.argmin(pct))
        dates = g["trade_date"].to_numpy()
        row = ep.loc[sym]
        assert row["trough_date"] == dates[t] and row["max_drawdown_pct"] == pct[t]
        first_peak = next(i for i in range(t + 1) if peak[i] == peak[t])
        assert row["peak_date"] == dates[first_peak]
        rec = [i for i in range(t, len(c)) if not np.isnan(c[i]) and c[i] >= peak[t]]
        if rec:
            assert row["recovery_date"] == dates[rec[0]]
            assert row["decline_days"] + row["recovery_days"] == row["total_days"]
        else:
            assert pd.isna(row["recovery_date"]) and pd.isna(row["total_days"])


def test_annual_figures(returns, returns_pd):
    got = ret.annual_metrics(returns).toPandas().set_index("symbol")
    for sym, g in returns_pd.groupby("symbol"):
        r = g["daily_return"].dropna().to_numpy()
        if len(r) == 0:
            assert pd.isna(got.loc[sym, "annual_return"])
            continue
        assert got.loc[sym, "annual_return"] == pytest.approx(round(r.mean() * 252, 2), abs=0.0100001)
        if len(r) >= 2:
            assert got.loc[sym, "annual_volatility"] == pytest.approx(
                round(r.std(ddof=1) * math.sqrt(252), 2), abs=1e-9
            )
    assert pd.isna(got.loc["CCC", "sharpe_ratio"])  # constant series: zero volatility


def test_rolling_volatility(returns, returns_pd):
    got = vol.rolling_volatility(returns).toPandas()
    for sym, g in returns_pd.groupby("symbol"):
        g = g.sort_values("trade_date")
        mine = got[got.symbol == sym].sort_values("trade_date")
        for n in vol.WINDOWS:
            want = g["daily_return"].rolling(n, min_periods=n).std(ddof=1).to_numpy()
            assert np.allclose(mine[f"vol_{n}"].to_numpy(dtype=float), want, equal_nan=True, atol=1e-12)


def test_exact_and_approx_quantiles(returns, returns_pd):
    exact = dist.return_quantiles(returns).toPandas().set_index("symbol")
    approx = dist.approx_return_quantiles(returns).toPandas().set_index("symbol")
    for sym, g in returns_pd.groupby("symbol"):
        r = np.sort(g["daily_return"].dropna().to_numpy())
        if len(r) == 0:
            assert sym not in exact.index
            continue
        assert exact.loc[sym, "q01"] == pytest.approx(np.quantile(r, 0.01))
        assert exact.loc[sym, "q99"] == pytest.approx(np.quantile(r, 0.99))
        for col, q in (("q01", 0.01), ("q99", 0.99)):
            v = approx.loc[sym, col]
            assert v in r
            assert (r < v).sum() <= math.ceil((q + 0.01) * len(r))
            assert (r <= v).sum() >= math.floor((q - 0.01) * len(r))


def test_histogram_and_kde(returns, returns_pd):
    valid = returns_pd.dropna(subset=["daily_return"])
    lo, hi = valid["daily_return"].min(), valid["daily_return"].max()
    hist = dist.return_histogram(returns).toPandas()
    kde = dist.return_kde(returns).toPandas()
    stacked = np.zeros(dist.BINS, dtype=np.int64)
    for sym in sorted(valid["symbol"].unique()):
        r = valid.loc[valid.symbol == sym, "daily_return"].to_numpy()
        counts, _ = np.histogram(r, bins=dist.BINS, range=(lo, hi))
        mine = hist[hist.symbol == sym].sort_values("bin")
        assert mine["n"].tolist() == counts.tolist()
        stacked += counts
        assert mine["stacked_n"].tolist() == stacked.tolist()
        s = r.std(ddof=1) if len(r) > 1 else 0.0
        mk = kde[kde.symbol == sym].sort_values("grid_index")
        if s == 0:
            assert mk.empty
            continue
        h = s * len(r) ** -0.2
        x = lo + np.arange(dist.KDE_POINTS) * (hi - lo) / (dist.KDE_POINTS - 1)
        dens = np.exp(-(((x[:, None] - r[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(r) * h * math.sqrt(2 * math.pi))
        assert np.allclose(mk["density"], dens, rtol=1e-9)
        assert np.allclose(mk["scaled_count"], dens * len(r) * (hi - lo) / dist.BINS, rtol=1e-9)


@pytest.mark.parametrize("block_days,tile_symbols", [(3, 1), (256, 2), (256, 512)])
def test_correlation(returns, returns_pd, block_days, tile_symbols):
    got = corr.return_correlation(returns, block_days=block_days, tile_symbols=tile_symbols).toPandas()
    syms = sorted(returns_pd["symbol"].unique())
    assert len(got) == len(syms) ** 2
    wide = returns_pd.pivot(index="trade_date", columns="symbol", values="daily_return")
    for a in syms:
        for b in syms:
            both = wide[[a, b]].dropna() if a != b else wide[[a]].dropna().assign(_b=lambda d: d[a])
            x, y = both.iloc[:, 0].to_numpy(), both.iloc[:, 1].to_numpy()
            v = got[(got.symbol_a == a) & (got.symbol_b == b)]["correlation"].iloc[0]
            if len(x) < 2 or x.std() == 0 or y.std() == 0:
                assert pd.isna(v)
            else:
                assert v == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_wide_layouts(returns, returns_pd):
    want = returns_pd.dropna(subset=["daily_return"]).pivot(index="trade_date", columns="symbol", values="daily_return")
    names = sorted(want.columns)
    wide = corr.returns_wide(returns, names).toPandas()
    assert list(wide.columns) == ["trade_date", *names]
    assert np.allclose(wide[names].to_numpy(dtype=float), want[names].to_numpy(dtype=float), equal_nan=True)
    maps = corr.returns_wide(returns).collect()
    assert [r.returns for r in maps] == [row.dropna().to_dict() for _, row in want.iterrows()]

    correlations = corr.return_correlation(returns)
    syms = sorted(returns_pd["symbol"].unique())
    matrix = corr.correlation_matrix(correlations, syms).toPandas()
    assert matrix["symbol"].tolist() == syms and list(matrix.columns) == ["symbol", *syms]
    m = matrix[syms].to_numpy(dtype=float)
    assert np.allclose(m, m.T, equal_nan=True)
    rows = corr.correlation_matrix(correlations).collect()
    assert [r.symbol for r in rows] == syms and all(sorted(r.correlations) == syms for r in rows)
    assert np.allclose([[np.nan if r.correlations[s] is None else r.correlations[s] for s in syms] for r in rows], m, equal_nan=True)


def test_a_larger_matrix_has_more_tasks_not_larger_ones(returns, monkeypatch):
    want = corr.correlation_matrix(corr.return_correlation(returns)).collect()
    monkeypatch.setattr(corr, "TASK_CELLS", 1)
    pairs = corr.return_correlation(returns, tile_symbols=1, symbol_count=len(want))
    matrix = corr.correlation_matrix(pairs, symbol_count=len(want))
    assert matrix.collect() == want and len(want) > 1
    text = matrix._jdf.queryExecution().toString()
    assert f", {len(want) ** 2}), REPARTITION_BY_NUM" in text
    assert f", {len(want) * (len(want) + 1) // 2}), REPARTITION_BY_NUM" in text


def test_quantiles_count_equal_returns_first(returns):
    """A group's rows then need no object of their own, however many groups there are."""
    plan = dist.return_quantiles(returns)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[symbol" in plan and plan.count("partial_count(1)") == 1


def test_annual_figures_worked_by_hand(spark):
    """Returns of 1, 3 and 2 hundredths: mean 0.02, sample deviation 0.01."""
    returns = spark.createDataFrame([("AAA", k) for k in (None, 1, 3, 2)], "symbol string, k bigint")
    row = ret.annual_metrics(returns).first()
    assert (row.annual_return, row.annual_volatility, row.sharpe_ratio) == (5.04, 0.16, 31.23)
    row = ret.annual_metrics(returns, trading_days=100, risk_free_rate=1.0).first()
    assert (row.annual_return, row.annual_volatility, row.sharpe_ratio) == (2.0, 0.1, 10.0)


def test_first_window_needs_one_bar_more_than_returns(spark):
    """Returns of 0 and 2 hundredths in turn; with 20 bars there are only 19 returns."""
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    rows = [(s, day(i), None if i == 0 else 2 * (i % 2)) for s, n in (("SHORT", 20), ("FULL", 21)) for i in range(n)]
    rows += [("FULL", day(i), 500) for i in range(21, 30)]
    got = vol.volatility_snapshot(spark.createDataFrame(rows, "symbol string, trade_date date, k bigint")).collect()
    got = {r.symbol: r for r in got}
    assert got["SHORT"].daily_vol_20 is None and got["SHORT"].annual_vol_20 is None
    assert got["FULL"].daily_vol_20 == 0.01026 and got["FULL"].annual_vol_20 == 0.16287
    assert got["FULL"].daily_vol_40 is None


def test_a_close_that_is_no_number_counts_as_missing(spark):
    """Made-up closes with NaN and infinity, as a load may store them."""
    closes = [10.0, float("nan"), 20.0, float("inf"), 5.0]
    day = lambda i: dt.date(2024, 1, 1 + i)
    rows = [(day(i), "NANX", 1.0, 1.0, 1.0, c, 1) for i, c in enumerate(closes)]
    bars = sel.price_bars(spark.createDataFrame(rows, PRICE_SCHEMA))
    got = ret.with_running(ret.with_returns(bars)).orderBy("trade_date").collect()
    assert [r.running_peak for r in got] == [10.0, 10.0, 20.0, 20.0, 20.0]
    assert [r.daily_return for r in got] == [None] * 5 and got[-1].drawdown_pct == -75.0

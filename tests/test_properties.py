"""Laws that must hold on the test tables whatever the values: drawdown is
never positive, the running peak never falls, episode durations add up,
correlation is symmetric and bounded, histogram counts add up to the
returns, and row order or partitioning change no result."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import frames_differ
from pricelab.operators import correlation as corr
from pricelab.operators import distribution as dist
from pricelab.operators import drawdown as dd
from pricelab.operators import returns as ret
from pricelab.operators import selection as sel
from pricelab.plans import risk
from pricelab.sources.tables import read_table


@pytest.fixture(scope="module")
def prices(spark, sf_mid):
    return read_table(spark, sf_mid, "prices")


@pytest.fixture(scope="module")
def running(prices):
    return ret.with_running(ret.with_returns(sel.price_bars(prices))).toPandas()


def test_drawdown_and_peak(running):
    assert (running["drawdown_pct"] <= 0).all()
    for _, g in running.sort_values("trade_date").groupby("symbol"):
        peaks = g["running_peak"].to_numpy()
        assert (np.diff(peaks) >= 0).all() and (peaks >= 0).all()


def test_episode_durations_add_up(prices):
    ep = dd.drawdown_episodes(ret.with_running(ret.with_returns(sel.price_bars(prices)))).toPandas()
    rec = ep[ep["recovery_date"].notna()]
    assert (rec["decline_days"] + rec["recovery_days"] == rec["total_days"]).all()
    assert (ep["peak_date"] <= ep["trough_date"]).all()
    assert ep.loc[ep["recovery_date"].isna(), "total_days"].isna().all()


def test_correlation_symmetric_and_bounded(prices):
    c = corr.return_correlation(ret.with_returns(sel.price_bars(prices))).toPandas()
    both = c.merge(c, left_on=["symbol_a", "symbol_b"], right_on=["symbol_b", "symbol_a"])
    assert np.allclose(both["correlation_x"], both["correlation_y"], equal_nan=True)
    v = c["correlation"].dropna()
    assert ((v >= -1) & (v <= 1)).all()
    diag = c[c.symbol_a == c.symbol_b]["correlation"].dropna()
    assert np.allclose(diag, 1.0)


def test_histogram_counts_add_up(prices):
    returns = ret.with_returns(sel.price_bars(prices))
    hist = dist.return_histogram(returns).toPandas()
    n = returns.where(F.col("k").isNotNull()).groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    assert (hist.groupby("symbol")["n"].sum() == n.reindex(hist["symbol"].unique())).all()
    last = sorted(hist["symbol"].unique())[-1]
    totals = hist.groupby("bin")["n"].sum()
    assert (hist[hist.symbol == last].set_index("bin")["stacked_n"] == totals).all()


def test_order_and_partitioning_change_nothing(prices):
    shuffled = prices.repartition(13, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=6))
    a = risk.risk_summary(sel.price_bars(prices)).toPandas()
    b = risk.risk_summary(sel.price_bars(shuffled)).toPandas()
    assert frames_differ(a, b, rel=0, abs_=0) is None, frames_differ(a, b, rel=0, abs_=0)

"""Each batch job against its DuckDB statement over the same tables.

The statements state the definitions directly (row-numbered picks, plain
window functions, self-joins), so agreement checks the Spark plans, which
use other methods (aggregates over structs, Gram sums, rank spans)."""

from __future__ import annotations

import os

import pytest

from frames import duckdb_frame, frames_differ
from pricelab.plans import jobs, reference_sql

BATCH = sorted(n for n in reference_sql.all_sql() if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_sql(spark, sf_mid, name):
    got = getattr(jobs, name)(spark, sf_mid).toPandas()
    want = duckdb_frame(reference_sql.all_sql()[name], sf_mid)
    assert len(got) > 0 or len(want) == 0
    assert frames_differ(got, want) is None, frames_differ(got, want)


@pytest.mark.parametrize("name", ["risk_panel", "return_correlation", "return_histogram", "watchlist_return_stats",
                                  "max_drawdown_episode", "load_raw_bars", "classify_payloads", "loss_limit_backtest", "period_bars",
                                  "price_gaps", "fetch_scale_audit", "watchlist_portfolio_performance", "watchlist_risk_shares",
                                  "market_exposure", "split_adjusted_prices", "volatility_window_backtest", "watchlist_diversifiers"])
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    got = getattr(jobs, name)(spark, odd).toPandas()
    want = duckdb_frame(reference_sql.all_sql()[name], odd)
    assert frames_differ(got, want) is None, frames_differ(got, want)


def test_watchlist_volume_interval_brackets_request_means(spark, sf_mid):
    requests = reference_sql.REQUESTS.split(",\nrequest_bars AS")[0]
    means = duckdb_frame(
        "WITH " + requests + """
        SELECT r.list_id, p.symbol, CAST(month(p.trade_date) AS INTEGER) AS month, avg(p.volume) AS mean_volume
        FROM requests r JOIN prices p
          ON p.symbol = r.symbol AND p.trade_date >= r.start_date AND (r.end_date IS NULL OR p.trade_date <= r.end_date)
        GROUP BY ALL""",
        sf_mid,
    )
    got = jobs.watchlist_monthly_volume_ci(spark, sf_mid).toPandas()
    assert frames_differ(got[["list_id", "symbol", "month", "mean_volume"]], means) is None
    assert ((got["ci_low"] <= got["mean_volume"] + 1e-6) & (got["mean_volume"] <= got["ci_high"] + 1e-6)).all()

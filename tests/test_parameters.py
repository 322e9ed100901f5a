"""Jobs called with symbol lists and date ranges against their statements
over a price view narrowed the same way: the range is applied before any
window, so series restart at the range's first bar."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from frames import TABLES, frames_differ
from pricelab.plans import jobs, reference_sql

START, END = dt.date(2024, 3, 1), dt.date(2026, 6, 30)
ASKED = [" vqzx", "VQZX\t", None]


def _narrowed_frame(sql: str, data_dir: str, symbols: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if t == "prices":
            listed = ", ".join(f"'{s}'" for s in symbols)
            con.execute(
                f"CREATE VIEW prices AS SELECT * FROM read_parquet('{path}') "
                f"WHERE symbol IN ({listed}) AND trade_date BETWEEN DATE '{START}' AND DATE '{END}'"
            )
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


@pytest.fixture(scope="module")
def other_symbol(spark, sf_mid):
    rows = jobs.scan_prices(spark, sf_mid).select("symbol").distinct().orderBy("symbol").collect()
    return next(r.symbol for r in rows if r.symbol != "VQZX")


@pytest.mark.parametrize(
    "name",
    ["annual_return", "sharpe_ratio", "risk_panel", "max_drawdown_episode", "rolling_volatility",
     "volatility_snapshot", "return_quantiles", "return_correlation", "return_histogram", "monthly_volume"],
)
def test_job_with_symbols_and_range(spark, sf_mid, other_symbol, name):
    asked = [*ASKED, f"  {other_symbol.lower()} "]
    got = getattr(jobs, name)(spark, sf_mid, symbols=asked, start=START, end=END).toPandas()
    want = _narrowed_frame(reference_sql.all_sql()[name], sf_mid, ["VQZX", other_symbol])
    assert len(want) > 0
    assert frames_differ(got, want) is None, frames_differ(got, want)


def test_return_stats_keeps_requested_symbols(spark, sf_mid):
    got = jobs.return_stats(spark, sf_mid, symbols=[" vqzx", "nope", "VQZX"], start=START, end=END).toPandas()
    assert list(got["symbol"]) == ["VQZX", "NOPE"]
    nope = got[got.symbol == "NOPE"].iloc[0]
    assert nope[["mean_return", "stddev_return", "min_return", "max_return"]].isna().all()


def test_risk_panel_follows_the_request(spark, sf_mid, other_symbol):
    for asked in (["VQZX", other_symbol], [other_symbol, "VQZX"]):
        rows = jobs.risk_panel(spark, sf_mid, symbols=asked, start=START, end=END).select("symbol", "trade_date").collect()
        assert rows == sorted(rows, key=lambda r: (asked.index(r.symbol), r.trade_date))


def test_short_range_is_refused(spark, sf_mid):
    with pytest.raises(ValueError):
        jobs.volatility_snapshot(spark, sf_mid, start="2025-01-01", end="2025-01-10")

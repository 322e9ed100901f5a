"""Physical plans: filters reach the Parquet scan, only needed columns are
read, the core analyses stay on the JVM (no Python evaluation), and the
number of shuffles does not grow with the number of symbols asked for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pricelab.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) in full."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_symbol_and_range_filters_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.symbol_period(spark, sf_small, " vqzx", "2025-01-01", "2026-06-30"))
    pushed = re.search(r"PushedFilters: (.*)$", plan, re.M).group(1)
    assert "EqualTo(symbol,VQZX)" in pushed
    assert "GreaterThanOrEqual(trade_date" in pushed and "LessThanOrEqual(trade_date" in pushed


def test_symbol_lists_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.risk_panel(spark, sf_small, symbols=["vqzx", " abc"], start="2024-01-01"))
    pushed = re.search(r"PushedFilters: (.*)$", plan, re.M).group(1)
    assert "In(symbol, [ABC,VQZX])" in pushed or "In(symbol, [VQZX,ABC])" in pushed


def test_only_needed_columns_are_read(spark, sf_small):
    plan = _plan(jobs.monthly_volume(spark, sf_small))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<trade_date:date,symbol:string,volume:bigint>"


@pytest.mark.parametrize(
    "name",
    ["risk_panel", "symbol_risk_summary", "max_drawdown_episode", "rolling_volatility", "return_stats",
     "return_quantiles", "return_histogram", "return_kde", "monthly_volume", "watchlist_risk_panel",
     "classify_payloads", "flatten_daily_payloads", "duplicate_price_keys"],
)
def test_core_analyses_stay_on_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["risk_panel", "symbol_risk_summary", "return_histogram", "return_correlation"])
def test_shuffles_do_not_grow_with_symbols(spark, sf_small, name):
    one = _plan(getattr(jobs, name)(spark, sf_small, symbols=["VQZX"]))
    many = _plan(getattr(jobs, name)(spark, sf_small, symbols=["VQZX", "A", "B", "C", "D", "E", "F"]))
    assert one.count("Exchange") == many.count("Exchange")

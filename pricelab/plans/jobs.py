"""Ready-to-run jobs: each reads the project's tables from a folder of Parquet
tables and returns its result as a DataFrame.

Analyses run over every symbol and the whole stored span unless a parameter
narrows them.  Jobs that write (loads, rewrites) put their output under a
new folder in the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.functions.dates import DateLike
from pricelab.functions.numeric import round_half_even
from pricelab.functions.symbols import normalize_symbols
from pricelab.operators import correlation as corr
from pricelab.operators import coverage, exposure, forecasts, limits, periods, portfolio, splits
from pricelab.operators import distribution as dist
from pricelab.operators import drawdown as dd
from pricelab.operators import returns as ret
from pricelab.operators import selection as sel
from pricelab.operators import volatility as vol
from pricelab.operators import volume as vlm
from pricelab.plans import risk, watchlists as wl
from pricelab.sources import loading, payloads as pl
from pricelab.sources.tables import read_table, scan_prices as scan, scratch_path, table_path

REQUEST = wl.REQUEST


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def _bars(spark, data_dir, symbols=None, start=None, end=None) -> DataFrame:
    return sel.price_bars(_prices(spark, data_dir), symbols, start, end)


def _symbol_count(spark, data_dir, symbols=None, start=None, end=None) -> int:
    return sel.select_prices(_prices(spark, data_dir), symbols, start, end).select("symbol").distinct().count()


def _returns(spark, data_dir, symbols=None, start=None, end=None) -> DataFrame:
    return ret.with_returns(_bars(spark, data_dir, symbols, start, end))


def _running(spark, data_dir, symbols=None, start=None, end=None) -> DataFrame:
    return ret.with_running(_returns(spark, data_dir, symbols, start, end))


def _in_request_order(rows: DataFrame, wanted: list[str] | None, *then: str) -> DataFrame:
    """Rows sorted by their symbol's place in ``wanted``; unsorted without it."""
    if not wanted:
        return rows
    return rows.orderBy(F.array_position(F.array(*map(F.lit, wanted)), F.col("symbol")), *then)


# Stored table and selections


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table with its declared schema."""
    return scan(spark, table_path(data_dir, "prices"))


def symbol_history(spark: SparkSession, data_dir: str, symbol: str = " vqzx") -> DataFrame:
    """All stored rows of one symbol (argument trimmed and upper-cased)."""
    return sel.symbol_history(_prices(spark, data_dir), symbol)


def symbol_period(
    spark: SparkSession, data_dir: str, symbol: str = "VQZX", start: DateLike = "2025-01-01", end: DateLike = "2026-06-30"
) -> DataFrame:
    """All stored rows of one symbol in an inclusive range, by date."""
    return sel.symbol_period(_prices(spark, data_dir), symbol, start, end)


def symbols_period(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """All stored rows of the symbols in range, by date and symbol."""
    return sel.symbols_period(_prices(spark, data_dir), symbols, start, end)


def open_close_span(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """One open and close per date and symbol, by date."""
    return sel.open_close_span(_prices(spark, data_dir), symbols, start, end)


# Returns and running values


def daily_log_return(
    spark: SparkSession, data_dir: str, symbols=None, start=None, end=None, return_decimals: int | None = 2
) -> DataFrame:
    """The returns timeline: close and daily return per bar, rounded half to
    even to ``return_decimals`` or, with None, at full precision."""
    if return_decimals == 2:
        returns = _returns(spark, data_dir, symbols, start, end)
    else:
        exact = ret.with_exact_returns(_bars(spark, data_dir, symbols, start, end))
        r = F.col("log_return")
        returns = exact.withColumn("daily_return", r if return_decimals is None else round_half_even(r, return_decimals))
    return returns.select("trade_date", "symbol", "close", "daily_return")


def running_peak(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Highest close so far per bar, from 0."""
    return _running(spark, data_dir, symbols, start, end).select("trade_date", "symbol", "close", "running_peak")


def drawdown(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Percent below the running peak per bar."""
    return _running(spark, data_dir, symbols, start, end).select(
        "trade_date", "symbol", "close", "running_peak", "drawdown_pct"
    )


def running_min_close(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Lowest close so far per bar."""
    return _running(spark, data_dir, symbols, start, end).select("trade_date", "symbol", "close", "running_min_close")


def annual_return(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Mean daily return times 252 per symbol."""
    return ret.annual_metrics(_returns(spark, data_dir, symbols, start, end)).select("symbol", "annual_return")


def annual_volatility(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Sample deviation of daily returns times sqrt(252) per symbol."""
    return ret.annual_metrics(_returns(spark, data_dir, symbols, start, end)).select("symbol", "annual_volatility")


def sharpe_ratio(
    spark: SparkSession,
    data_dir: str,
    symbols=None,
    start=None,
    end=None,
    trading_days: int = ret.TRADING_DAYS,
    risk_free_rate: float = ret.RISK_FREE_RATE,
) -> DataFrame:
    """Annual return, volatility and the Sharpe ratio per symbol."""
    returns = _returns(spark, data_dir, symbols, start, end)
    return ret.annual_metrics(returns, trading_days=trading_days, risk_free_rate=risk_free_rate)


def risk_profile(spark: SparkSession, data_dir: str, symbol: str = "VQZX", start=None, end=None) -> DataFrame:
    """One symbol's daily risk table."""
    return risk.risk_table(_bars(spark, data_dir, [symbol], start, end), row_index=False)


def risk_panel(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """The daily risk table of many symbols, with a per-symbol row number; by
    request order and date if symbols are given."""
    panel = risk.risk_table(_bars(spark, data_dir, symbols, start, end))
    return _in_request_order(panel, normalize_symbols(symbols), "row_index")


def symbol_risk_summary(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """One row of risk figures per symbol."""
    return risk.risk_summary(_bars(spark, data_dir, symbols, start, end))


def loss_limit_backtest(
    spark: SparkSession, data_dir: str, symbols=None, start=None, end=None, window: int = limits.WINDOW, q: float = limits.QUANTILE
) -> DataFrame:
    """How often each symbol fell below the loss limit set from the preceding
    returns, and its limit for the next day."""
    return limits.loss_limit_backtest(ret.with_exact_returns(_bars(spark, data_dir, symbols, start, end)), window, q)


def period_bars(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None, period: str = "month") -> DataFrame:
    """Weekly, monthly, quarterly or yearly bars per symbol."""
    return periods.period_bars(sel.dedup_bars(sel.select_prices(_prices(spark, data_dir), symbols, start, end)), period)


# Drawdown episode


def max_drawdown_trough(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """The deepest drawdown's day, close and peak per symbol."""
    return dd.max_drawdown_trough(_running(spark, data_dir, symbols, start, end))


def drawdown_peak_date(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """First date of the peak before the deepest drawdown per symbol."""
    return dd.drawdown_peak_date(_running(spark, data_dir, symbols, start, end))


def drawdown_recovery(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """First day regaining the prior peak after the deepest drawdown."""
    return dd.drawdown_recovery(_running(spark, data_dir, symbols, start, end))


def max_drawdown_episode(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Peak, trough, recovery and durations per symbol."""
    return dd.drawdown_episodes(_running(spark, data_dir, symbols, start, end))


# Volatility


def rolling_volatility(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Per bar, the deviation of the last 20 to 100 returns."""
    return vol.rolling_volatility(_returns(spark, data_dir, symbols, start, end))


def volatility_snapshot(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """First full window volatilities per symbol."""
    vol.check_range(start, end)
    return vol.volatility_snapshot(_returns(spark, data_dir, symbols, start, end))


def daily_volatility_long(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """The daily snapshot volatilities as long rows."""
    return vol.daily_volatility_long(volatility_snapshot(spark, data_dir, symbols, start, end))


def annual_volatility_long(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """The annualised snapshot volatilities as long rows (20, 40, 60, 100)."""
    return vol.annual_volatility_long(volatility_snapshot(spark, data_dir, symbols, start, end))


def volatility_window_backtest(
    spark: SparkSession, data_dir: str, symbols=None, start=None, end=None, windows=vol.WINDOWS, horizon: int = forecasts.HORIZON
) -> DataFrame:
    """How well each window's volatility foretells the next month's, per symbol."""
    returns = ret.with_exact_returns(_bars(spark, data_dir, symbols, start, end))
    return forecasts.volatility_window_backtest(returns, windows, horizon)


# Distribution and correlation


def return_stats(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Return moments per requested symbol, in request order (default: every
    stored symbol, in no particular order)."""
    prices = _prices(spark, data_dir)
    wanted = normalize_symbols(symbols)
    if wanted is None:
        requested = prices.select("symbol").distinct()
    else:
        requested = spark.createDataFrame([(s,) for s in wanted], "symbol string")
    stats = dist.return_stats(ret.with_returns(sel.price_bars(prices, wanted, start, end)), requested=requested)
    stats = stats.select("symbol", "mean_return", "stddev_return", "min_return", "max_return")
    return _in_request_order(stats, wanted)


def return_quantiles(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Exact 1% and 99% return quantiles per symbol."""
    return dist.return_quantiles(_returns(spark, data_dir, symbols, start, end))


def approx_return_quantiles(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Sketch-based 1% and 99% return quantiles per symbol."""
    return dist.approx_return_quantiles(_returns(spark, data_dir, symbols, start, end))


def return_histogram(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Stacked 50-bin histogram of returns over the pooled range."""
    return dist.return_histogram(_returns(spark, data_dir, symbols, start, end))


def return_kde(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Gaussian KDE of returns on 200 points over the pooled range."""
    return dist.return_kde(_returns(spark, data_dir, symbols, start, end))


def return_correlation(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Pearson correlation of returns for every ordered pair of symbols."""
    return corr.return_correlation(
        _returns(spark, data_dir, symbols, start, end), symbol_count=_symbol_count(spark, data_dir, symbols, start, end)
    )


def returns_wide(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Returns by date: a column per requested symbol, or a map of all symbols."""
    return corr.returns_wide(_returns(spark, data_dir, symbols, start, end), normalize_symbols(symbols))


def correlation_matrix(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """The square correlation matrix: a column per requested symbol, or a map of all symbols."""
    correlations = return_correlation(spark, data_dir, symbols, start, end)
    return corr.correlation_matrix(correlations, normalize_symbols(symbols), _symbol_count(spark, data_dir, symbols, start, end))


# Volume


def daily_volume_by_month(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Daily volumes tagged with their month, one row per stored row."""
    return vlm.daily_volume_by_month(sel.select_prices(_prices(spark, data_dir), symbols, start, end))


def monthly_volume(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Total volume per symbol and month of year."""
    return vlm.monthly_volume(sel.select_prices(_prices(spark, data_dir), symbols, start, end))


def monthly_volume_by_year(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Total volume per symbol, year and month."""
    rows = sel.select_prices(_prices(spark, data_dir), symbols, start, end)
    return vlm.monthly_volume(rows, by_year=True).select("symbol", "year", "month", "monthly_volume")


def monthly_mean_volume(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Mean daily volume per symbol and month of year."""
    return vlm.monthly_mean_volume(sel.select_prices(_prices(spark, data_dir), symbols, start, end))


def monthly_volume_ci(
    spark: SparkSession, data_dir: str, symbols=None, start=None, end=None, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% interval of the mean daily volume per symbol and month."""
    rows = sel.select_prices(_prices(spark, data_dir), symbols, start, end)
    return vlm.monthly_volume_ci(rows, resamples=resamples, seed=seed)


# Market


def market_exposure(
    spark: SparkSession, data_dir: str, symbols=None, start=None, end=None, trading_days: int = ret.TRADING_DAYS, risk_free_rate: float = ret.RISK_FREE_RATE
) -> DataFrame:
    """How each symbol moves with the market of all stored symbols, and what it earns and risks beyond."""
    returns = ret.with_exact_returns(_bars(spark, data_dir, None, start, end))
    return exposure.market_exposure(returns, symbols, trading_days, risk_free_rate)


# Watchlist requests


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watchlist_requests(read_table(spark, data_dir, "watchlists"))


def _request_returns(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    requests = _requests(spark, data_dir) if requests is None else requests
    return ret.with_returns(wl.request_closes(requests, _prices(spark, data_dir)), REQUEST, F.col("previous_close"))


def watchlist_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily risk table of every request over its own range."""
    bars = wl.request_bars(_requests(spark, data_dir), _prices(spark, data_dir), running=True)
    return risk.risk_table(bars, wl.SERIES, known=True).drop("share")


def watchlist_annual_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual return, volatility and Sharpe ratio per request and symbol."""
    return ret.annual_metrics(_request_returns(spark, data_dir), wl.SERIES).drop("share")


def watchlist_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moments per request and symbol, in request order, unknown
    symbols included with NULLs."""
    requests = _requests(spark, data_dir)
    stats = dist.return_stats(_request_returns(spark, data_dir, requests), REQUEST)
    out = requests.select("list_id", "list_pos", "symbol").join(stats, list(REQUEST), "left")
    return out.select(
        "list_id", "list_pos", "symbol", "mean_return", "stddev_return", "min_return", "max_return"
    )


def watchlist_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1% and 99% quantiles per request and symbol."""
    return dist.return_quantiles(_request_returns(spark, data_dir), wl.SERIES).drop("share")


def watchlist_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked histogram of each request over its own pooled range."""
    return dist.return_histogram(_request_returns(spark, data_dir), REQUEST, pool=("list_id",))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise return correlations among each request's symbols."""
    return corr.return_correlation(_request_returns(spark, data_dir), pool=("list_id",), keys=wl.SERIES)


def watchlist_drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximum drawdown episode per request and symbol."""
    running = ret.with_running(_request_returns(spark, data_dir), wl.SERIES)
    return dd.drawdown_episodes(running, wl.SERIES).drop("share")


def watchlist_volatility_snapshot(spark: SparkSession, data_dir: str, refused: str | None = None) -> DataFrame:
    """First-window volatilities per accepted request and symbol.  The refused
    requests are written to the new table ``refused``, by default under the
    session's ``spark.checkpoint.dir``."""
    watchlist_refused_requests(spark, data_dir).write.parquet(refused or scratch_path(spark, "refused-requests"))
    requests = wl.accepted_snapshot_requests(_requests(spark, data_dir))
    return vol.volatility_snapshot(_request_returns(spark, data_dir, requests), wl.SERIES).drop("share")


def watchlist_refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the first-window volatility report refuses, with the reason."""
    return wl.refused_snapshot_requests(read_table(spark, data_dir, "watchlists"))


def _request_exact_returns(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    return ret.with_exact_returns(wl.request_closes(requests, _prices(spark, data_dir)), REQUEST, F.col("previous_close"))


def watchlist_portfolio_performance(
    spark: SparkSession, data_dir: str, trading_days: int = ret.TRADING_DAYS, risk_free_rate: float = ret.RISK_FREE_RATE
) -> DataFrame:
    """How an equally weighted portfolio of each request's symbols did."""
    return portfolio.performance(_request_exact_returns(spark, data_dir, _requests(spark, data_dir)), trading_days, risk_free_rate)


def watchlist_risk_shares(spark: SparkSession, data_dir: str, trading_days: int = ret.TRADING_DAYS) -> DataFrame:
    """Each symbol's share in the risk of its request's equally weighted portfolio."""
    requests = _requests(spark, data_dir)
    return portfolio.risk_shares(_request_exact_returns(spark, data_dir, requests), requests, trading_days)


def watchlist_min_variance_weights(spark: SparkSession, data_dir: str, min_coverage: float = portfolio.MIN_COVERAGE) -> DataFrame:
    """The long-only weights with the lowest variance for each request."""
    return portfolio.min_variance_weights(_request_exact_returns(spark, data_dir, _requests(spark, data_dir)), min_coverage)


def watchlist_diversifiers(
    spark: SparkSession, data_dir: str, top: int = exposure.TOP, min_coverage: float = portfolio.MIN_COVERAGE, min_days: int = exposure.MIN_DAYS
) -> DataFrame:
    """The symbols outside each request that moved least with its portfolio."""
    requests = _requests(spark, data_dir)
    previous = F.lag("trade_date").over(ret.series_window())
    returns = ret.with_exact_returns(_bars(spark, data_dir)).withColumn("previous_date", previous)
    return exposure.diversifiers(_request_exact_returns(spark, data_dir, requests), requests, returns, top, min_coverage, min_days)


def watchlist_stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests whose reports change once the landed payloads refresh the
    price table.  The changed bars are written to a new table first."""
    path = scratch_path(spark, "changed-bars")
    incoming = pl.flatten_daily_payloads(read_table(spark, data_dir, "payloads"), deduplicate=False)
    loading.changed_bars(incoming, _prices(spark, data_dir)).write.parquet(path)
    return wl.stale_requests(_requests(spark, data_dir), spark.read.parquet(path))


def watchlist_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume per request, symbol and month of year."""
    rows = wl.request_volume_rows(_requests(spark, data_dir), _prices(spark, data_dir))
    return vlm.monthly_volume(rows, REQUEST).select("list_id", "symbol", "month", "monthly_volume")


def watchlist_monthly_volume_ci(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% interval of the mean daily volume per request, symbol and
    month of year over the request's range: the error band of each request's
    volume chart.  Stored rows count as stored, repeats included."""
    return vlm.range_volume_ci(_prices(spark, data_dir), _requests(spark, data_dir), resamples=resamples, seed=seed)


# Ingest and table maintenance


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed payload."""
    return pl.classify_payloads(read_table(spark, data_dir, "payloads"))


def flatten_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid bars of the good payloads."""
    return pl.flatten_daily_payloads(read_table(spark, data_dir, "payloads"))


def audit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty bars of good payloads, written to a quarantine table and returned
    from it."""
    out = scratch_path(spark, "quarantine")
    pl.audit_bars(read_table(spark, data_dir, "payloads")).write.parquet(out)
    return spark.read.parquet(out)


def ingest_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload statuses and bar faults per symbol."""
    return pl.ingest_fault_summary(read_table(spark, data_dir, "payloads"))


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed payloads into a new price table and return what was appended."""
    target, quarantine = scratch_path(spark, "prices"), scratch_path(spark, "quarantine")
    report = loading.ingest_payloads(read_table(spark, data_dir, "payloads"), target, quarantine)
    return _written(spark, report, target)


def load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flattened bars into a new price table and return what was appended."""
    target = scratch_path(spark, "prices")
    report = loading.load_raw_bars(read_table(spark, data_dir, "raw_bars"), target)
    return _written(spark, report, target)


def refresh_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the price table up to date with the landed payloads, as a new table, and return it."""
    target, quarantine = scratch_path(spark, "prices"), scratch_path(spark, "quarantine")
    loading.refresh_price_table(read_table(spark, data_dir, "payloads"), _prices(spark, data_dir), target, quarantine)
    return scan(spark, target)


def _written(spark: SparkSession, report: loading.LoadReport, target: str) -> DataFrame:
    from pricelab.schema import PRICE_SCHEMA

    if report.rows_written == 0:
        return spark.createDataFrame([], PRICE_SCHEMA)
    return scan(spark, target)


def dedup_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the price table with one bar per key into a new table."""
    return loading.dedup_price_table(_prices(spark, data_dir), scratch_path(spark, "prices-dedup"))


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once and whether their copies disagree."""
    return loading.duplicate_price_keys(_prices(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str, factors=splits.SPLIT_FACTORS, band: float = splits.SPLIT_BAND) -> DataFrame:
    """Restate the price table on each symbol's latest share count, as a new table, and return it."""
    path = scratch_path(spark, "prices-split-adjusted")
    splits.split_adjusted(_prices(spark, data_dir), factors, band).write.parquet(path)
    return spark.read.parquet(path)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of market days on which a listed symbol lacks a usable close."""
    return coverage.price_gaps(_prices(spark, data_dir))


def fetch_scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each fetch's closes compare with those loaded first for the same days."""
    raw_bars = read_table(spark, data_dir, "raw_bars")
    return coverage.fetch_scale_audit(loading.clean_raw_bars_rows(raw_bars), raw_bars.count())


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "DataFrame", "SparkSession", "DateLike"}]

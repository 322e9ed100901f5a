"""Watchlist requests: every request is analysed over its own symbols and range.

A request's series is keyed by ``(list_id, symbol)``, so the same operators
that serve single analyses run for all requests at once, and two requests
naming one symbol are independent series.  Requests reach the bars by an
equi-join on (symbol, share) followed by the range test.  The requests
that name one symbol are dealt into shares of about :data:`SHARE_REQUESTS`, and
the symbol's bars are repeated once per share, so that no task makes all
rows of a popular symbol.  A request's series lies in one share: operators keyed
by :data:`SERIES` work where the join has put the rows, without moving them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelab.functions.symbols import clean_symbol
from pricelab.operators.returns import annual_columns, running_window, series_window, with_returns
from pricelab.operators.selection import dedup_bars, finite_closes
from pricelab.operators.volatility import MIN_RANGE_DAYS

REQUEST = ("list_id", "symbol")
#: The same series, with the share that tells Spark where they lie.
SERIES = (*REQUEST, "share")
#: Requests naming one symbol that a join partition serves, on average.
SHARE_REQUESTS = 256
#: Bars of a symbol whose running extremes are kept together.
BLOCK_BARS = 64


def watchlist_requests(watchlists: DataFrame) -> DataFrame:
    """One row per request and distinct normalised symbol: ``list_id,
    list_pos, symbol, start_date, end_date``.

    Symbols are trimmed and upper-cased, NULL elements dropped and repeats
    kept once; ``list_pos`` is the 0-based rank of the symbol's first
    occurrence.  Requests whose start is after their end are dropped.
    """
    valid = watchlists.where(F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date")))
    items = valid.select(
        "list_id", "start_date", "end_date", F.posexplode("symbols").alias("pos", "raw")
    ).where(F.col("raw").isNotNull())
    first = items.groupBy("list_id", "start_date", "end_date", clean_symbol("raw").alias("symbol")).agg(
        F.min("pos").alias("first_pos")
    )
    order = Window.partitionBy("list_id").orderBy("first_pos")
    return first.select(
        "list_id",
        (F.row_number().over(order) - 1).cast("int").alias("list_pos"),
        "symbol",
        "start_date",
        "end_date",
    )


def refused_snapshot_requests(watchlists: DataFrame, min_days: int = MIN_RANGE_DAYS) -> DataFrame:
    """Requests whose range is under ``min_days`` calendar days (an open end is
    never refused), with the reason: the first-window volatility report
    refuses them."""
    span = F.datediff("end_date", "start_date")
    return watchlists.where(F.col("end_date").isNotNull() & (span < min_days)).select(
        "list_id",
        "start_date",
        "end_date",
        F.format_string("range of %d days is under %d", span, F.lit(min_days)).alias("reason"),
    )


def accepted_snapshot_requests(requests: DataFrame, min_days: int = MIN_RANGE_DAYS) -> DataFrame:
    """The requests the first-window volatility report accepts."""
    span = F.datediff("end_date", "start_date")
    return requests.where(F.col("end_date").isNull() | (span >= min_days))


def rows_in_requests(requests: DataFrame, rows: DataFrame, share_requests: int = SHARE_REQUESTS) -> DataFrame:
    """Each row of ``rows`` (``trade_date, symbol, ...``) once per request that
    names its symbol and covers its date, with ``list_id`` added."""
    return _matched(requests, rows, share_requests).drop("start_date", "share")


def _matched(requests: DataFrame, rows: DataFrame, share_requests: int = SHARE_REQUESTS) -> DataFrame:
    """As :func:`rows_in_requests`, with each request's ``start_date`` and ``share``."""
    dealt, shares = _dealt(requests, share_requests)
    return _in_shares(rows, shares).join(dealt, ["symbol", "share"]).where(_covers("trade_date", "trade_date")).drop("end_date")


def _dealt(requests: DataFrame, share_requests: int = SHARE_REQUESTS) -> tuple[DataFrame, DataFrame]:
    """Each request's symbols and range with their ``share``, and how many shares each symbol has."""
    shares = requests.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / F.lit(share_requests)).alias("_shares"))
    dealt = requests.join(shares, "symbol").select(
        "list_id", "symbol", "start_date", "end_date", F.pmod(F.xxhash64("list_id"), F.col("_shares")).alias("share")
    )
    return dealt, shares


def _in_shares(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Each row once per share of its symbol."""
    return rows.join(shares, "symbol").select(
        *rows.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shares") - 1)).alias("share")
    )


def _covers(first: str | Column, last: str | Column) -> Column:
    """Whether a request's range meets the days from ``first`` to ``last``."""
    first, last = (F.col(c) if isinstance(c, str) else c for c in (first, last))
    return (last >= F.col("start_date")) & (F.col("end_date").isNull() | (first <= F.col("end_date")))


def _bars_of(requests: DataFrame, prices: DataFrame) -> DataFrame:
    wanted = requests.select("symbol").distinct()
    return finite_closes(dedup_bars(prices.join(wanted, "symbol", "left_semi")))


def request_bars(requests: DataFrame, prices: DataFrame, running: bool = False) -> DataFrame:
    """Deduplicated bars of each request's symbols within its range, with their ``share``.

    With ``running``, also what :func:`pricelab.plans.risk.risk_table` needs to know of a bar's series: ``row_index``,
    ``previous_close``, ``highest_close`` and ``lowest_close`` so far, and the
    annual figures.  No request's bars are sorted for it: a symbol's bars are
    put in order once, in blocks, and a request only works out where it starts
    and what the extremes were before each of its blocks.
    """
    bars = _bars_of(requests, prices)
    if not running:
        return _matched(requests, bars).drop("start_date")
    dealt, shares = _dealt(requests)
    placed = _placed(bars)
    series = _series(dealt, _in_shares(_blocks(placed), shares))
    found = _in_shares(placed.drop("n", "s1", "s2", "day_before"), shares).join(series, ["symbol", "share"]).where(_covers("trade_date", "trade_date"))
    index = F.col("place") - F.col("start_place")
    block = F.col("block") - F.col("start_block")
    so_far = lambda pick, name: F.when(block == 0, F.get(f"start_{name}", index)).otherwise(pick(F.get(f"block_{name}", block - 1), F.col(name)))
    return found.select(
        *SERIES, *[c for c in bars.columns if c != "symbol"], index.cast("bigint").alias("row_index"),
        F.when(index > 0, F.col("close_before")).alias("previous_close"),
        so_far(F.greatest, "highest").alias("highest_close"), so_far(F.least, "lowest").alias("lowest_close"),
        "annual_return", "annual_volatility", "sharpe_ratio",
    )


def _placed(bars: DataFrame) -> DataFrame:
    """Each symbol's bars with their ``place`` from 0 and their ``block``, the bar
    before, the sums of all returns so far and the extremes of the block so far."""
    by_date, run, k = series_window(), running_window(), F.col("k")
    rows = with_returns(bars).select(
        *bars.columns, (F.row_number().over(by_date) - 1).alias("place"),
        F.lag("close").over(by_date).alias("close_before"), F.lag("trade_date").over(by_date).alias("day_before"),
        F.count(k).over(run).alias("n"), *[F.coalesce(F.sum(x).over(run), F.lit(0)).alias(name) for x, name in ((k, "s1"), (k * k, "s2"))],
    ).withColumn("block", F.floor(F.col("place") / BLOCK_BARS).cast("int"))
    in_block = running_window(("symbol", "block"))
    return rows.withColumns({"highest": F.max("close").over(in_block), "lowest": F.min("close").over(in_block)})


def _blocks(placed: DataFrame) -> DataFrame:
    """One row per symbol and block, with its bars in ``days``."""
    day = F.struct("trade_date", "close", "place", "n", "s1", "s2", "day_before")
    return placed.groupBy("symbol", "block").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"), F.sort_array(F.collect_list(day)).alias("days")
    )


def _series(dealt: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per request and symbol with bars in its range: where it starts, the
    running extremes of its first block's bars and of its blocks, and its annual figures."""
    whole = (F.col("first_day") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("last_day") <= F.col("end_date")))
    within = F.filter("days", lambda day: _covers(day["trade_date"], day["trade_date"]))
    parts = blocks.join(dealt, ["symbol", "share"]).where(_covers("first_day", "last_day"))
    parts = parts.withColumn("days", F.when(whole, F.col("days")).otherwise(within)).where(F.size("days") > 0)
    first, last, closes = F.get("days", F.lit(0)), F.element_at("days", -1), F.col("days.close")
    is_first = first["day_before"].isNull() | (first["day_before"] < F.col("start_date"))
    start = F.struct("block", first["place"].alias("place"), *[first[c].alias(c) for c in ("n", "s1", "s2")], closes.alias("closes"))
    request = (*SERIES, "start_date", "end_date")
    series = parts.select(
        *request, F.when(is_first, start).alias("start"), F.struct("block", *[last[c].alias(c) for c in ("n", "s1", "s2")]).alias("end"),
        F.struct("block", F.array_max(closes).alias("highest"), F.array_min(closes).alias("lowest")).alias("part"),
    ).groupBy(*request).agg(F.max("start").alias("start"), F.max("end").alias("end"), F.sort_array(F.collect_list("part")).alias("parts"))
    # The return of a series' first bar is not one of its own, so it is left out with all before it.
    sums = [F.col(f"end.{c}") - F.col(f"start.{c}") for c in ("n", "s1", "s2")]
    so_far = lambda values, pick: F.transform(values, lambda _, i: pick(F.slice(values, 1, i + 1)))
    return series.select(
        *request, F.col("start.block").alias("start_block"), F.col("start.place").alias("start_place"), *annual_columns(*sums),
        so_far(F.col("start.closes"), F.array_max).alias("start_highest"), so_far(F.col("start.closes"), F.array_min).alias("start_lowest"),
        so_far(F.col("parts.highest"), F.array_max).alias("block_highest"), so_far(F.col("parts.lowest"), F.array_min).alias("block_lowest"),
    )


def request_closes(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """``list_id, symbol, share, trade_date, close`` of each request's bars and
    ``previous_close``, that of the bar before, NULL on a series' first bar.

    The bar before is looked up once for each symbol, not for each request that
    names it: only whether it lies in the range depends on the request.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    closes = _bars_of(requests, prices).select(
        "symbol", "trade_date", "close", F.lag("close").over(by_date).alias("_close_before"), F.lag("trade_date").over(by_date).alias("_day_before")
    )
    found = _matched(requests, closes)
    previous = F.when(F.col("_day_before") >= F.col("start_date"), F.col("_close_before"))
    return found.select(*SERIES, "trade_date", "close", previous.alias("previous_close"))


def request_volume_rows(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored volume of each request's symbols per day in its range, repeats
    summed as stored (pre-aggregated per day before the join)."""
    wanted = requests.select("symbol").distinct()
    daily = (
        prices.join(wanted, "symbol", "left_semi")
        .groupBy("trade_date", "symbol")
        .agg(F.sum("volume").alias("volume"))
    )
    return rows_in_requests(requests, daily)


def stale_requests(requests: DataFrame, changed: DataFrame) -> DataFrame:
    """The requests that name a symbol with a changed bar in their range: how
    many bars are new and corrected, of how many symbols, and since when.

    ``changed`` is read more than once: pass a written table of
    :func:`pricelab.sources.loading.changed_bars`.
    """
    return rows_in_requests(requests, changed).groupBy("list_id").agg(
        F.count_if("is_new").alias("new_bars"),
        F.count_if(~F.col("is_new")).alias("corrected_bars"),
        F.count_distinct("symbol").alias("changed_symbols"),
        F.min("trade_date").alias("first_change"),
    )

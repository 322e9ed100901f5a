"""Cleaning batches of bars and appending them to the price table.

Loads append without looking at stored rows; repeated appends are resolved
later by the readers (which deduplicate per key) or by rewriting the table
with :func:`dedup_price_table`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.functions.dates import parse_iso_date
from pricelab.functions.symbols import clean_symbol
from pricelab.operators.selection import BAR_FIELDS, BAR_KEY, dedup_bars
from pricelab.schema import PRICE_COLUMNS
from pricelab.sources import payloads as pl


@dataclass
class LoadReport:
    """What a load did: ``status`` is ``loaded`` or ``refused_empty``; of a
    refresh ``refreshed`` or, if no payload held a usable bar, ``nothing_new``."""

    status: str
    rows_written: int
    target: str
    details: dict = field(default_factory=dict)

    def __str__(self) -> str:
        if self.status == "refused_empty":
            return f"REFUSED: the batch is empty, nothing written to {self.target}"
        if self.status == "nothing_new":
            return f"NOTHING NEW: no payload held a usable bar; {self.rows_written} stored rows written to {self.target}"
        if self.status == "refreshed":
            return f"REFRESHED: {self.rows_written} rows written to {self.target}"
        return f"LOADED: {self.rows_written} rows appended to {self.target}"


def first_arrival(bars: DataFrame) -> DataFrame:
    """One bar per (trade_date, symbol): the lowest (payload_seq, pos) wins.

    A ``min`` over a struct led by the arrival order, so copies and competing
    bars of one key combine map-side before the shuffle.
    """
    pick = F.min(F.struct("payload_seq", "pos", "open", "high", "low", "close", "volume")).alias("b")
    return bars.groupBy("trade_date", "symbol").agg(pick).select(
        "trade_date", "symbol", *[F.col(f"b.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")]
    )


def clean_raw_bars_rows(raw_bars: DataFrame) -> DataFrame:
    """Flattened bars with symbols trimmed and upper-cased and dates kept only
    as exact real YYYY-MM-DD (trimmed first); other rows are dropped.  Prices
    and volume are copied unchanged, NaN and negatives included."""
    return raw_bars.select(
        "payload_seq",
        "pos",
        clean_symbol("symbol").alias("symbol"),
        parse_iso_date(F.trim(F.col("trade_date"))).alias("trade_date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    ).where(F.col("trade_date").isNotNull())


def clean_raw_bars(raw_bars: DataFrame) -> DataFrame:
    """A batch of flattened bars ready to append: cleaned rows, delivered
    copies once and the first arrival per (trade_date, symbol)."""
    return first_arrival(clean_raw_bars_rows(raw_bars))


def append_prices(batch: DataFrame, target: str | object, storage=StorageLevel.MEMORY_AND_DISK) -> LoadReport:
    """Append a batch to the price table, refusing an empty one.

    ``target`` is a Parquet folder or a :class:`pricelab.sources.jdbc.JdbcTable`.
    The batch is persisted (recomputable from its lineage if an executor is
    lost) so that counting it and writing it run the plan once.
    """
    from pricelab.sources.jdbc import JdbcTable, export_prices_jdbc

    rows = batch.select(*PRICE_COLUMNS).persist(storage)
    try:
        n = rows.count()
        name = target.table if isinstance(target, JdbcTable) else str(target)
        if n == 0:
            return LoadReport("refused_empty", 0, name)
        if isinstance(target, JdbcTable):
            export_prices_jdbc(rows, target)
        else:
            rows.write.mode("append").parquet(str(target))
        return LoadReport("loaded", n, name)
    finally:
        rows.unpersist()


def load_raw_bars(raw_bars: DataFrame, target: str | object) -> LoadReport:
    """Clean a batch of flattened bars and append it to the price table."""
    return append_prices(clean_raw_bars(raw_bars), target)


def payload_bars(payloads: DataFrame) -> DataFrame:
    """The bars a batch of payloads contributes: valid bars, first arrival per
    (trade_date, symbol) by payload_seq then series position."""
    return first_arrival(pl.flatten_daily_payloads(payloads))


def ingest_payloads(
    payloads: DataFrame, target: str | object, quarantine: str | None = None, storage=StorageLevel.MEMORY_AND_DISK
) -> LoadReport:
    """Batch ingest of landed payloads into the price table.

    Classifies every payload, writes faulty bars to ``quarantine`` (a Parquet
    folder, appended) when given, refuses a batch without bars and appends
    the rest.  The report's details hold payload counts per status.
    """
    with _landed(payloads, storage) as landed:
        report = append_prices(first_arrival(pl.kept_bars(landed.bars)), target)
        report.details["payloads"] = landed.report_on(quarantine)
    return report


def merged_bars(incoming: DataFrame, prices: DataFrame) -> DataFrame:
    """One bar per (trade_date, symbol) of ``incoming`` (with ``payload_seq`` and
    ``pos``) and the stored ``prices``.

    Later fetches correct earlier ones, and both correct what is stored, but a
    bar whose close is NULL or NaN only stands where there is no better one.  Of
    stored bars, the one with the lowest close stays (NaN, then NULL last), then
    by open, high, low and volume.  The winner's columns stay together.  Merging
    the result with the same bars again changes nothing.
    """
    best = _ranked_bars(incoming, prices).groupBy(*BAR_KEY).agg(F.min("rank").alias("best"))
    return best.select(*BAR_KEY, *[F.col(f"best.{c}").alias(c) for c in BAR_FIELDS])


def _ranked_bars(incoming: DataFrame, prices: DataFrame) -> DataFrame:
    """All bars with their ``rank``: the lowest of a key stands."""
    value = [F.col(c) for c in BAR_FIELDS]
    arrivals = incoming.select(*BAR_KEY, *value, F.lit(0).alias("stored"), (-F.col("payload_seq")).alias("age"), "pos")
    stored = prices.select(*BAR_KEY, *value, F.lit(1).alias("stored"), F.lit(0).cast("bigint").alias("age"), F.lit(0).alias("pos"))
    missing = F.col("close").isNull()
    rank = F.struct((missing | F.isnan("close")).alias("useless"), "stored", "age", "pos", missing.alias("missing"), "close", "open", "high", "low", "volume")
    return arrivals.unionByName(stored).select(*BAR_KEY, rank.alias("rank"))


def changed_bars(incoming: DataFrame, prices: DataFrame) -> DataFrame:
    """The keys whose bar :func:`merged_bars` adds or alters, as ``trade_date,
    symbol, is_new``.

    The stored bar is the one that :func:`dedup_price_table` keeps.  One
    aggregate finds both it and the merged bar, so the tables are shuffled once.
    """
    stored = F.when(F.col("rank.stored") == 1, F.col("rank"))
    both = _ranked_bars(incoming, prices).groupBy(*BAR_KEY).agg(F.min("rank").alias("after"), F.min(stored).alias("before"))
    value = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in BAR_FIELDS])
    is_new = F.col("before").isNull()
    return both.where(is_new | ~value("before").eqNullSafe(value("after"))).select(*BAR_KEY, is_new.alias("is_new"))


def refresh_price_table(
    payloads: DataFrame, prices: DataFrame, target: str, quarantine: str | None = None, storage=StorageLevel.MEMORY_AND_DISK
) -> LoadReport:
    """Write the price table, brought up to date with landed payloads, to a new folder.

    See :func:`merged_bars` for which bar stands.  ``prices`` is left as it is, so
    a refresh that fails can be repeated, and readers change over when it is
    done.  Faulty bars are appended to ``quarantine`` (a Parquet folder) when given.
    """
    with _landed(payloads, storage) as landed:
        incoming = pl.kept_bars(landed.bars)
        status = "nothing_new" if incoming.isEmpty() else "refreshed"
        merged_bars(incoming, prices).write.mode("errorifexists").parquet(target)
        details = {"payloads": landed.report_on(quarantine)}
    return LoadReport(status, prices.sparkSession.read.parquet(target).count(), target, details)


@dataclass
class _Landed:
    """The typed bars of landed payloads, held for several uses."""

    rows: DataFrame

    @property
    def bars(self) -> DataFrame:
        """Copies of a payload included: picking one bar per key settles them."""
        return self.rows.where("pos is not null")

    def report_on(self, quarantine: str | None) -> dict[str, int]:
        """Append the faulty bars to ``quarantine`` and count distinct payloads per status."""
        if quarantine is not None:
            pl.faulty_bars(self.bars).distinct().write.mode("append").parquet(quarantine)
        payloads = self.rows.where("pos is null or pos = 0").select("payload_seq", "status").distinct()
        return {r["status"]: r["n"] for r in payloads.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}


@contextmanager
def _landed(payloads: DataFrame, storage: StorageLevel) -> Iterator[_Landed]:
    """Parse all payloads once; what is persisted can be computed again if an
    executor is lost."""
    rows = pl.landed_bars(payloads).persist(storage)
    try:
        yield _Landed(rows)
    finally:
        rows.unpersist()


def dedup_price_table(prices: DataFrame, target: str) -> DataFrame:
    """Write the price table again with one bar per (trade_date, symbol) to a
    new folder, leaving the input untouched, and return the written table.

    The kept copy sorts first by close (NULL last), then open, high, low and
    volume; the result is a subset of the input rows.
    """
    dedup_bars(prices).select(*PRICE_COLUMNS).write.mode("errorifexists").parquet(target)
    spark = prices.sparkSession
    return spark.read.parquet(target)


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Keys stored more than once: how many rows, how many distinct non-NULL
    closes, whether any close is NULL and whether the copies disagree in any
    column (NULL equal to NULL).

    Copies of a key disagree when some value column has two different
    non-NULL values (its min and max differ) or mixes NULL with non-NULL
    values (its non-NULL count is neither 0 nor the row count).  These are
    fixed-width aggregates, so every stage plans as a hash aggregate.
    """
    values = [c for c in PRICE_COLUMNS if c not in ("trade_date", "symbol")]
    per_column = [
        agg
        for c in values
        for agg in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}"))
    ]
    agg = prices.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("close").alias("distinct_closes"),
        F.max(F.col("close").isNull()).alias("has_null_close"),
        *per_column,
    )
    rows = F.col("rows")
    differs = [
        (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < rows))
        for c in values
    ]
    conflicting = differs[0]
    for d in differs[1:]:
        conflicting = conflicting | d
    return agg.where(rows > 1).select(
        "trade_date",
        "symbol",
        rows.cast("bigint").alias("rows"),
        F.col("distinct_closes").cast("bigint").alias("distinct_closes"),
        "has_null_close",
        F.coalesce(conflicting, F.lit(False)).alias("conflicting"),
    )

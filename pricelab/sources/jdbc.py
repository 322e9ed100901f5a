"""The price table in a relational database over JDBC.

Writes append in batches and create the table with fixed column types when
absent; reads split the table into parallel slices of ``trade_date``, whose
generated predicates cover every row exactly once, boundaries and NULL dates
included, and then enforce the declared schema.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.schema import PRICE_COLUMNS, PRICE_SCHEMA

INSERT_BATCH = 100
CREATE_COLUMN_TYPES = (
    "trade_date DATE, symbol VARCHAR(32), open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume BIGINT"
)
READ_SCHEMA = "trade_date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume LONG"


@dataclass
class JdbcTable:
    """A database table: JDBC URL, table name and connection properties
    (``user``, ``password``, ``driver``, ...)."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def export_prices_jdbc(prices: DataFrame, target: JdbcTable, batch_size: int = INSERT_BATCH) -> None:
    """Append the price table's seven columns to ``target`` in insert batches
    of ``batch_size`` rows, creating the table with fixed types if absent."""
    writer = (
        prices.select(*PRICE_COLUMNS)
        .write.format("jdbc")
        .mode("append")
        .option("url", target.url)
        .option("dbtable", target.table)
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", CREATE_COLUMN_TYPES)
    )
    for k, v in target.properties.items():
        writer = writer.option(k, v)
    writer.save()


def _reader(spark: SparkSession, source: JdbcTable):
    reader = spark.read.format("jdbc").option("url", source.url)
    for k, v in source.properties.items():
        reader = reader.option(k, v)
    return reader


def date_bounds(spark: SparkSession, source: JdbcTable) -> tuple[dt.date | None, dt.date | None]:
    """The table's first and last trade_date, computed in the database."""
    q = f"SELECT MIN(trade_date) AS lo, MAX(trade_date) AS hi FROM {source.table}"
    row = _reader(spark, source).option("query", q).load().first()
    return row["lo"], row["hi"]


def read_prices_jdbc(
    spark: SparkSession,
    source: JdbcTable,
    num_partitions: int = 16,
    lower: dt.date | None = None,
    upper: dt.date | None = None,
) -> DataFrame:
    """Read the price table in ``num_partitions`` parallel slices of trade_date.

    Bounds default to the stored range.  Spark's first slice also takes dates
    below the lower bound and NULL dates, its last slice those above the upper
    bound, so the slices partition the table exactly.
    """
    if lower is None or upper is None:
        lo, hi = date_bounds(spark, source)
        lower, upper = lower or lo, upper or hi
    reader = _reader(spark, source).option("dbtable", source.table).option("customSchema", READ_SCHEMA)
    if lower is not None and upper is not None and upper > lower:
        reader = (
            reader.option("partitionColumn", "trade_date")
            .option("lowerBound", lower.isoformat())
            .option("upperBound", upper.isoformat())
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_SCHEMA.fields])

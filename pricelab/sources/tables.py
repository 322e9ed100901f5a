"""Reading tables with their declared schemas, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelab.schema import PAYLOAD_SCHEMA, PRICE_SCHEMA, RAW_BAR_SCHEMA, WATCHLIST_SCHEMA

DECLARED = {
    "prices": PRICE_SCHEMA,
    "raw_bars": RAW_BAR_SCHEMA,
    "payloads": PAYLOAD_SCHEMA,
    "watchlists": WATCHLIST_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table's columns cannot be read with the declared types."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, T.TimestampType | T.TimestampNTZType)
    return stored == declared


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and return exactly the declared columns.

    The stored schema (from the file footers, no data read) must hold every
    declared column with its declared type; anything else is an error rather
    than a silent cast.  Extra stored columns are ignored.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``data_dir`` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), DECLARED[name])


def scan_prices(spark: SparkSession, path: str) -> DataFrame:
    """The stored price table with exactly its seven declared columns."""
    return read_declared(spark, path, PRICE_SCHEMA)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's checkpoint folder.

    Jobs that write tables or keep streaming progress put them there, because
    on a cluster that folder is shared by all executors and survives the loss
    of any of them.  The setting is read from the session, never invented.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"

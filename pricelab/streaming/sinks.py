"""Exactly-once sinks for streaming results, and readers of their final state.

Appended rows go to Spark's Parquet file sink, whose commit log makes each
micro-batch visible exactly once.  Running figures are written in update
mode: every micro-batch writes the keys it changed into its own
``batch_id=N`` folder, replacing that folder if the batch is replayed after a
failure, so a replay never doubles a row.  The current value of a key is the
one from its latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(
    rows: DataFrame,
    target: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream's rows to the Parquet table at ``target``."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start(target)


def start_updates(
    updates: DataFrame,
    target: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``target/batch_id=N``.

    ``updates`` is a streaming DataFrame in update mode (a running aggregate
    or a stateful operator).  Rewriting the folder of a replayed batch makes
    the sink idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def latest_values(spark: SparkSession, target: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current row of every key written by :func:`start_updates`.

    A ``max`` over a struct led by the batch number, so it plans as a partial
    aggregate and each key's updates combine map-side.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    try:
        log = reader.parquet(target)
    except AnalysisException:
        if schema is None:
            raise
        log = spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

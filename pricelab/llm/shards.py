"""Shards of whole records in random order, by a two-pass external shuffle.

The first pass scatters the records over buckets that fit in memory, by hashes
of their ids with a seed.  The second shuffles each bucket (Fisher-Yates) and
numbers its records.  Equal documents with different ids are spread like any
others, so a large group of copies needs no care.

A record's shard depends on its id and the number of shards only, and one more
shard takes records into itself without moving any other.

* Null and empty texts are records like any others.
* Rows with equal ids, or without one, share a shard; their order is random too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 20_240_229


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard with the highest hash of seed, shard and key."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def shuffle(docs: DataFrame, key: str = "doc_id", shards: int = 8, bucket_rows: int = 2048, seed: int = SEED) -> DataFrame:
    """All columns of ``docs``, in ``record``, with ``shard`` and ``slot``.

    The slots of a shard run from 0 without a gap, in its random order.
    Buckets hold about ``bucket_rows`` records, whatever the number of rows.
    """
    rows = docs.select(F.struct("*").alias("record"), shard_of(F.col(key), shards, seed).alias("shard"))
    buckets = max(1, -(-docs.select(F.lit(1)).count() // (bucket_rows * shards)))
    bucket = lambda id_, salt: F.pmod(F.xxhash64(F.lit(seed + 1), id_, salt), F.lit(buckets))
    rows = rows.withColumn("bucket", bucket(F.col(f"record.{key}"), F.lit(0)))
    sizes = docs.select(shard_of(F.col(key), shards, seed).alias("shard"), bucket(F.col(key), F.lit(0)).alias("bucket")).groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    gathered = rows.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    gathered = gathered.join(sizes, ["shard", "bucket"]).sortWithinPartitions("shard", "bucket")
    return gathered.select("shard", "first", F.posexplode(F.shuffle("records", seed)).alias("at", "record")).select(
        "record", "shard", (F.col("first") + F.col("at")).alias("slot")
    )


def write(shuffled: DataFrame, path: str) -> None:
    """Write the records as Parquet, one folder for each shard, in order of ``slot`` within each file."""
    shuffled.select("record.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot")).sortWithinPartitions("_shard", "_slot").write.partitionBy("_shard").parquet(path)

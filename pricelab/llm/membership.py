"""Joining wide rows by id with a table that names only some of them, without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids are marked in this many bits by their hashes, whatever their number: 8 MB at most.
BITS = 1 << 26


def split(wide: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``wide`` whose ``key`` may be in ``ids``, and those whose ``key`` surely isn't.

    Only the first need a shuffle to be joined with ``ids``.  They are all rows
    with such a key and a few others, more the more ids there are.  Rows
    without a ``key`` are in the second.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    marks = ids.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_marks")
    )
    placed = wide.withColumns({"_bucket": F.when(F.col(key).isNotNull(), F.bitmap_bucket_number(bit)), "_place": F.bitmap_bit_position(bit)})
    marked = placed.join(F.broadcast(marks), "_bucket", "left")
    is_set = F.expr("getbit(cast(conv(hex(substring(_marks, cast(_place div 8 as int) + 1, 1)), 16, 10) as int), cast(_place % 8 as int)) = 1")
    likely = F.coalesce(is_set, F.lit(False))
    return marked.where(likely).select(*wide.columns), marked.where(~likely).select(*wide.columns)

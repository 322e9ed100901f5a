"""Declared schemas of the stored and landed tables."""

from pyspark.sql import types as T

# The stored daily price table: one bar per (trade_date, symbol), not enforced.
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)

PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]

# Flattened bars of fetched batches, before cleaning and loading.
RAW_BAR_SCHEMA = T.StructType(
    [
        T.StructField("payload_seq", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("trade_date", T.StringType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)

# Landed API responses, one row per fetch.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_seq", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Requested analyses: a symbol list and an inclusive date range.
WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType(), True),
        T.StructField("symbols", T.ArrayType(T.StringType(), True), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

# The part of a response body that holds the bars: a map from date to a map of
# field name to the field's text, kept in the order written.
SERIES_KEY = "Time Series (Daily)"

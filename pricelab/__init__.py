"""pricelab: daily stock-price analytics as lazy Spark DataFrame functions.

Every operator takes a DataFrame (normally the stored price table) and returns a
DataFrame built from Spark's own expressions, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans the shuffles.  Symbols are partitions,
never a Python loop.

Functions of this package that run inside Python tasks are sent to the
executors by value, so the package needs to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

from pricelab.schema import PRICE_SCHEMA, RAW_BAR_SCHEMA

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["PRICE_SCHEMA", "RAW_BAR_SCHEMA"]

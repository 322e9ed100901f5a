"""Rounding and moment helpers with NumPy's half-to-even semantics.

Returns are stored as whole hundredths (``k = r * 100``), so sums, means and
variances over them can be formed exactly from integer sums and rounded once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SQRT_TRADING_DAYS = math.sqrt(252.0)


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double like NumPy: scale, round half to even, scale back.

    Adding 0.0 turns a negative zero into 0.0.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_quotient(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` for integer columns, rounded half to even to ``digits``.

    The quotient is formed in decimal arithmetic, so a true midpoint is seen as
    one and rounded to even; a NULL or zero denominator gives NULL.
    """
    q = num.cast(DecimalType(20, 0)) / den.cast(DecimalType(20, 0))
    return F.when(den != 0, F.bround(q, digits).cast("double"))


def sample_std_from_sums(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares of integers.

    ``n * s2 - s1 * s1`` is exact in 64-bit integers, so a constant series
    gives exactly 0.  NULL under two values.
    """
    spread = (n * s2 - s1 * s1).cast("double")
    nn = n.cast("double")
    return F.when(n >= 2, F.sqrt(F.greatest(spread, F.lit(0.0)) / (nn * (nn - F.lit(1.0)))))

"""Date arguments and strict date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str | tuple[int, int, int] | None


def as_date(value: DateLike) -> dt.date | None:
    """Accept a ``date``, a ``datetime``, an ISO string or a ``(y, m, d)`` tuple."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip())
    if isinstance(value, tuple | list) and len(value) == 3:
        return dt.date(*(int(v) for v in value))
    raise TypeError(f"not a date: {value!r}")


def parse_iso_date(col: Column) -> Column:
    """A real calendar date written exactly as ``YYYY-MM-DD``, else NULL.

    Other layouts (``2020/03/04``, ``20200304``, a time part) and impossible
    days (``2021-02-30``) give NULL; so does year 0, which no calendar has.
    """
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    shape = col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shape & (F.year(parsed) >= 1), parsed)

"""Normalising symbol arguments and symbol columns.

Symbols are compared trimmed of surrounding white space and upper-cased, both in
arguments and in landed data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around a symbol: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def normalize_symbol(symbol: str) -> str:
    """Trim and upper-case one symbol argument."""
    return symbol.strip(WHITESPACE).upper()


def normalize_symbols(symbols: str | Iterable[str | None] | None) -> list[str] | None:
    """Trim and upper-case symbol arguments, once each, in request order.

    ``None`` means every symbol; a single string is a list of one.  NULL
    elements are ignored.
    """
    if symbols is None:
        return None
    if isinstance(symbols, str):
        symbols = [symbols]
    seen: dict[str, None] = {}
    for s in symbols:
        if s is None:
            continue
        seen.setdefault(normalize_symbol(s), None)
    return list(seen)


def clean_symbol(col: Column | str) -> Column:
    """The column trimmed of surrounding white space and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(WHITESPACE)))

"""DataFrame-to-DataFrame operators over the price table.

Each operator works on every selected series at once.  A series is identified
by ``keys``: ``("symbol",)`` for the plain analyses, ``("list_id", "symbol")``
when each watchlist request is its own series.
"""

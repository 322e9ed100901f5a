"""A loss limit from the recent past, and how well it would have held."""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

WINDOW, QUANTILE = 252, 0.01
#: A return counts as a breach only if it is below its limit by more than this.
TOLERANCE = 1e-12


def moving_quantile(values: np.ndarray, window: int, q: float) -> np.ndarray:
    """The ``q``-quantile of each run of ``window`` values, linearly interpolated.

    The window is kept sorted: a step takes one value out and puts one in.
    """
    found = np.empty(max(len(values) - window + 1, 0))
    place = (window - 1) * q
    low, high = math.floor(place), math.ceil(place)
    values = values.tolist()
    ordered = sorted(values[: window - 1])
    for i in range(len(found)):
        insort(ordered, values[i + window - 1])
        found[i] = ordered[low] + (place - low) * (ordered[high] - ordered[low])
        del ordered[bisect_left(ordered, values[i])]
    return found


def loss_limit_backtest(returns: DataFrame, window: int = WINDOW, q: float = QUANTILE) -> DataFrame:
    """Per symbol, how often ``log_return`` fell below the ``q``-quantile of the
    ``window`` returns before it, by how much at worst, and the limit that
    follows from the last ``window`` returns.

    NULL returns are left out.  A symbol is one task's group: one row for each of
    its trading days.
    """
    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.sort_values("trade_date")["log_return"].dropna().to_numpy()
        limits = moving_quantile(r, window, q)
        below = limits[:-1] - r[window:]
        breaches = below[below > TOLERANCE]
        return pd.DataFrame(
            {
                "symbol": [pdf["symbol"].iloc[0]],
                "tested_days": [len(below)],
                "breaches": [len(breaches)],
                "breach_rate": [len(breaches) / len(below) if len(below) else None],
                "worst_excess": [breaches.max() if len(breaches) else None],
                "next_limit": [limits[-1] if len(limits) else None],
            }
        )

    return returns.select("symbol", "trade_date", "log_return").groupBy("symbol").applyInPandas(
        test, "symbol string, tested_days bigint, breaches bigint, breach_rate double, worst_excess double, next_limit double"
    )

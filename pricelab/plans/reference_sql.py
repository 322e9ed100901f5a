"""DuckDB statements that state what the jobs of :mod:`pricelab.plans.jobs`
return with their default parameters, over the tables registered as views
under their names.  Tests run both and compare.

The statements follow the definitions, not the Spark plans: a row-numbered
pick per key, plain window functions over each series and self-joins where
the jobs use aggregates over structs, prefix sums or Gram matrices.  Exact
roundings of means are done in integer arithmetic on the returns' whole
hundredths; deviations use the same integer sums, so both sides form the
same double before rounding half to even.
"""

from __future__ import annotations

# The white space trimmed around symbols: space, tab, newline, carriage
# return, vertical tab and form feed.
WHITESPACE = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
EPSILON_FREE_SQRT_252 = "sqrt(252.0)"

# One bar per (trade_date, symbol): lowest close (NULL last), then open, high,
# low, volume.
BARS = """
bars AS (
    SELECT trade_date, symbol, open, high, low, close, volume
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trade_date, symbol
            ORDER BY close ASC NULLS LAST, open, high, low, volume
        ) AS pick
        FROM prices
    )
    WHERE pick = 1
)"""

# Daily log returns in whole hundredths (k) and as a double, per series.
RETURNS = """
returns AS (
    SELECT *, k / 100.0 AS daily_return
    FROM (
        SELECT *,
            CAST(round_even(CASE WHEN close <> 0 AND prev <> 0 AND close / prev > 0
                            THEN ln(close / prev) END * 100.0, 0) AS BIGINT) AS k
        FROM (
            SELECT *, lag(close) OVER (PARTITION BY {keys} ORDER BY trade_date) AS prev
            FROM {source}
        )
    )
)"""

RUNNING = """
running AS (
    SELECT *,
        CASE WHEN running_peak > close
             THEN round_even((close / running_peak - 1.0) * 100.0 * 100.0, 0) / 100.0 + 0.0
             ELSE 0.0 END AS drawdown_pct
    FROM (
        SELECT *,
            greatest(coalesce(max(close) OVER run, 0.0), 0.0) AS running_peak,
            min(close) OVER run AS running_min_close
        FROM returns
        WINDOW run AS (PARTITION BY {keys} ORDER BY trade_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    )
)"""


def _returns(keys: str = "symbol", source: str = "bars") -> str:
    return RETURNS.format(keys=keys, source=source)


def _running(keys: str = "symbol") -> str:
    return RUNNING.format(keys=keys)


def _half_even_ratio(p: str, q: str) -> str:
    """round(p / q) half to even for integers p and q > 0, exactly."""
    r = f"(((({p}) % ({q})) + ({q})) % ({q}))"
    base = f"((({p}) - {r}) // ({q}))"
    return (
        f"({base} + CASE WHEN 2 * {r} > ({q}) THEN 1 "
        f"WHEN 2 * {r} = ({q}) AND {base} % 2 <> 0 THEN 1 ELSE 0 END)"
    )


def _round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


def _sd(n: str = "n", s1: str = "s1", s2: str = "s2") -> str:
    """Sample deviation of the returns (as doubles) from integer sums of k."""
    return (
        f"(CASE WHEN {n} >= 2 THEN sqrt(greatest(CAST({n} * {s2} - {s1} * {s1} AS DOUBLE), 0.0)"
        f" / (CAST({n} AS DOUBLE) * (CAST({n} AS DOUBLE) - 1.0))) / 100.0 END)"
    )


def _annual(keys: str = "symbol") -> str:
    """CTE ``annual``: annual_return, annual_volatility, sharpe_ratio per series."""
    ar = f"(CASE WHEN n > 0 THEN {_half_even_ratio('s1 * 252', 'n')} / 100.0 END)"
    av = _round(f"{_sd()} * {EPSILON_FREE_SQRT_252}", 2)
    return f"""
sums AS (
    SELECT {keys}, count(k) AS n, sum(k) AS s1, sum(k * k) AS s2 FROM returns GROUP BY {keys}
),
annual AS (
    SELECT *, CASE WHEN annual_volatility IS NOT NULL AND annual_volatility <> 0
                   THEN {_round('(annual_return - 0.0425) / annual_volatility', 2)} END AS sharpe_ratio
    FROM (SELECT {keys}, n, s1, s2, {ar} AS annual_return, {av} AS annual_volatility FROM sums)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ANNUAL_METRICS = _with(BARS, _returns(), _annual()) + """
SELECT symbol, annual_return, annual_volatility, sharpe_ratio FROM annual"""

ANNUAL_RETURN = _with(BARS, _returns(), _annual()) + "\nSELECT symbol, annual_return FROM annual"

ANNUAL_VOLATILITY = _with(BARS, _returns(), _annual()) + "\nSELECT symbol, annual_volatility FROM annual"

OPEN_CLOSE_SPAN = _with(BARS) + "\nSELECT trade_date, symbol, open, close FROM bars ORDER BY trade_date, symbol"

DAILY_LOG_RETURN = _with(BARS, _returns()) + "\nSELECT trade_date, symbol, close, daily_return FROM returns"

RUNNING_PEAK = _with(BARS, _returns(), _running()) + "\nSELECT trade_date, symbol, close, running_peak FROM running"

DRAWDOWN = _with(BARS, _returns(), _running()) + """
SELECT trade_date, symbol, close, running_peak, drawdown_pct FROM running"""

RUNNING_MIN_CLOSE = _with(BARS, _returns(), _running()) + """
SELECT trade_date, symbol, close, running_min_close FROM running"""


RISK_PANEL = _with(BARS, _returns(), _running(), _annual()) + """
SELECT CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS BIGINT) AS row_index,
    trade_date, symbol, open, close, daily_return, annual_return, annual_volatility, sharpe_ratio,
    running_peak, drawdown_pct, running_min_close
FROM running JOIN annual USING (symbol)"""

RISK_PROFILE = _with(BARS, _returns(), _running(), _annual()) + """
SELECT trade_date, symbol, open, close, daily_return, annual_return, annual_volatility, sharpe_ratio,
    running_peak, drawdown_pct, running_min_close
FROM running JOIN annual USING (symbol)
WHERE symbol = 'VQZX'"""


def _episodes(keys: str = "symbol") -> str:
    """CTE ``episodes`` over ``running``: the maximum drawdown episode."""
    on = " AND ".join(f"r.{k} = t.{k}" for k in keys.split(", "))
    return f"""
troughs AS (
    SELECT {keys}, trade_date AS trough_date, close AS trough_close, running_peak AS peak_close,
           drawdown_pct AS max_drawdown_pct
    FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY drawdown_pct, trade_date) AS pick
          FROM running)
    WHERE pick = 1
),
peaks AS (
    SELECT {", ".join("t." + k for k in keys.split(", "))}, min(r.trade_date) AS peak_date
    FROM troughs t JOIN running r ON {on}
    WHERE r.running_peak = t.peak_close AND r.trade_date <= t.trough_date
    GROUP BY {", ".join("t." + k for k in keys.split(", "))}
),
recoveries AS (
    SELECT {keys}, recovery_date, recovery_close FROM (
        SELECT {", ".join("t." + k for k in keys.split(", "))}, r.trade_date AS recovery_date,
               r.close AS recovery_close,
               row_number() OVER (PARTITION BY {", ".join("t." + k for k in keys.split(", "))}
                                  ORDER BY r.trade_date) AS pick
        FROM troughs t JOIN running r ON {on}
        WHERE r.trade_date >= t.trough_date AND r.close >= t.peak_close
    ) WHERE pick = 1
),
episodes AS (
    SELECT t.*, p.peak_date, v.recovery_date, v.recovery_close,
        CAST(date_diff('day', p.peak_date, t.trough_date) AS BIGINT) AS decline_days,
        CAST(date_diff('day', t.trough_date, v.recovery_date) AS BIGINT) AS recovery_days,
        CAST(date_diff('day', p.peak_date, v.recovery_date) AS BIGINT) AS total_days
    FROM troughs t
    LEFT JOIN peaks p USING ({keys})
    LEFT JOIN recoveries v USING ({keys})
)"""


_EPISODE_COLUMNS = (
    "peak_date, peak_close, trough_date, trough_close, max_drawdown_pct, recovery_date, recovery_close, "
    "decline_days, recovery_days, total_days"
)

MAX_DRAWDOWN_EPISODE = _with(BARS, _returns(), _running(), _episodes()) + f"""
SELECT symbol, {_EPISODE_COLUMNS} FROM episodes"""

MAX_DRAWDOWN_TROUGH = _with(BARS, _returns(), _running(), _episodes()) + """
SELECT symbol, trough_date, trough_close, peak_close, max_drawdown_pct FROM episodes"""

DRAWDOWN_PEAK_DATE = _with(BARS, _returns(), _running(), _episodes()) + """
SELECT symbol, peak_date FROM episodes"""

DRAWDOWN_RECOVERY = _with(BARS, _returns(), _running(), _episodes()) + """
SELECT symbol, recovery_date, recovery_close FROM episodes"""

WINDOWS = (20, 40, 60, 80, 100)


def _rolling_columns(keys: str = "symbol") -> str:
    cols = []
    for n in WINDOWS:
        frame = f"(PARTITION BY {keys} ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        cnt, s1, s2 = f"count(k) OVER {frame}", f"sum(k) OVER {frame}", f"sum(k * k) OVER {frame}"
        full = f"row_number() OVER (PARTITION BY {keys} ORDER BY trade_date) >= {n} AND {cnt} = {n}"
        cols.append(f"CASE WHEN {full} THEN {_sd(cnt, s1, s2)} END AS vol_{n}")
    return ",\n    ".join(cols)


ROLLING_VOLATILITY = _with(BARS, _returns()) + f"""
SELECT trade_date, symbol,
    {_rolling_columns()}
FROM returns"""


def _snapshot(keys: str = "symbol", source: str = "returns") -> str:
    """CTE ``snapshot``: first full window volatilities per series."""
    daily, annual = [], []
    for n in WINDOWS:
        cond = f"rn BETWEEN 2 AND {n + 1}"
        cnt = f"count(CASE WHEN {cond} THEN k END)"
        s1 = f"sum(CASE WHEN {cond} THEN k END)"
        s2 = f"sum(CASE WHEN {cond} THEN k * k END)"
        full = f"max(rn) >= {n + 1} AND {cnt} = {n}"
        daily.append(f"CASE WHEN {full} THEN {_round(_sd(cnt, s1, s2), 5)} END AS daily_vol_{n}")
        annual.append(f"{_round(f'daily_vol_{n} * sqrt(252.0)', 5)} AS annual_vol_{n}")
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY trade_date) AS rn FROM {source}
),
daily_snapshot AS (
    SELECT {keys}, {", ".join(daily)} FROM numbered GROUP BY {keys}
),
snapshot AS (
    SELECT *, {", ".join(annual)} FROM daily_snapshot
)"""


_SNAPSHOT_COLUMNS = ", ".join([f"daily_vol_{n}" for n in WINDOWS] + [f"annual_vol_{n}" for n in WINDOWS])

VOLATILITY_SNAPSHOT = _with(BARS, _returns(), _snapshot()) + f"""
SELECT symbol, {_SNAPSHOT_COLUMNS} FROM snapshot"""

DAILY_VOLATILITY_LONG = _with(BARS, _returns(), _snapshot()) + "\n" + "\nUNION ALL\n".join(
    f"SELECT symbol, {n} AS window_days, daily_vol_{n} AS volatility FROM snapshot" for n in WINDOWS
)

ANNUAL_VOLATILITY_LONG = _with(BARS, _returns(), _snapshot()) + "\n" + "\nUNION ALL\n".join(
    f"SELECT symbol, {n} AS window_days, annual_vol_{n} AS volatility FROM snapshot" for n in (20, 40, 60, 100)
)


def _moments(keys: str = "symbol") -> str:
    mean = f"(CASE WHEN n > 0 THEN {_half_even_ratio('s1 * 1000', 'n')} / 100000.0 END)"
    return f"""
moments AS (
    SELECT {keys}, {mean} AS mean_return, {_round(_sd(), 5)} AS stddev_return,
           {_round('lo', 5)} AS min_return, {_round('hi', 5)} AS max_return
    FROM (SELECT {keys}, count(k) AS n, sum(k) AS s1, sum(k * k) AS s2,
                 min(daily_return) AS lo, max(daily_return) AS hi
          FROM returns GROUP BY {keys})
)"""


RETURN_STATS = _with(BARS, _returns(), _moments()) + """
SELECT s.symbol, m.mean_return, m.stddev_return, m.min_return, m.max_return
FROM (SELECT DISTINCT symbol FROM prices) s LEFT JOIN moments m USING (symbol)"""


def _quantiles(keys: str = "symbol") -> str:
    """CTE ``quantiles``: q01 and q99 per series, interpolated from the order
    statistics at floor(h) and floor(h) + 1."""
    parts = []
    for name, q in (("q01", 0.01), ("q99", 0.99)):
        h = f"(CAST(n - 1 AS DOUBLE) * {q})"
        lo = f"max(CASE WHEN i = floor({h}) THEN daily_return END)"
        hi = f"coalesce(max(CASE WHEN i = floor({h}) + 1 THEN daily_return END), {lo})"
        parts.append(f"{lo} + ({h} - floor({h})) * ({hi} - {lo}) AS {name}")
    return f"""
ranked AS (
    SELECT {keys}, daily_return,
           row_number() OVER (PARTITION BY {keys} ORDER BY daily_return) - 1 AS i,
           count(*) OVER (PARTITION BY {keys}) AS n
    FROM returns WHERE k IS NOT NULL
),
quantiles AS (
    SELECT {keys}, {", ".join(parts)} FROM ranked GROUP BY {keys}, n
)"""


RETURN_QUANTILES = _with(BARS, _returns(), _quantiles()) + "\nSELECT symbol, q01, q99 FROM quantiles"


def _correlations(pool: str = "") -> str:
    """CTE ``correlations``: every ordered pair of a pool's symbols with bars."""
    pk = f"{pool}, " if pool else ""
    on_pool = f"a.{pool} = b.{pool} AND " if pool else ""
    using = f"{pool}, " if pool else ""
    return f"""
valid AS (SELECT {pk}symbol, trade_date, k FROM returns WHERE k IS NOT NULL),
pair_sums AS (
    SELECT {"a." + pool + ", " if pool else ""}a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
           sum(a.k) AS sa, sum(b.k) AS sb, sum(a.k * a.k) AS saa, sum(b.k * b.k) AS sbb, sum(a.k * b.k) AS sab
    FROM valid a JOIN valid b ON {on_pool}a.trade_date = b.trade_date
    GROUP BY ALL
),
pair_values AS (
    SELECT *, n * sab - sa * sb AS cov, n * saa - sa * sa AS va, n * sbb - sb * sb AS vb FROM pair_sums
),
series AS (SELECT DISTINCT {pk}symbol FROM returns),
correlations AS (
    SELECT {"a." + pool + ", " if pool else ""}a.symbol AS symbol_a, b.symbol AS symbol_b,
        CASE WHEN v.n >= 2 AND v.va > 0 AND v.vb > 0
             THEN least(greatest(CAST(v.cov AS DOUBLE) / sqrt(CAST(v.va AS DOUBLE)) / sqrt(CAST(v.vb AS DOUBLE)),
                                 -1.0), 1.0) END AS correlation
    FROM series a JOIN series b {"ON a." + pool + " = b." + pool if pool else "ON TRUE"}
    LEFT JOIN pair_values v ON {"v." + pool + " = a." + pool + " AND " if pool else ""}v.symbol_a = a.symbol
         AND v.symbol_b = b.symbol
)"""


RETURN_CORRELATION = _with(BARS, _returns(), _correlations()) + """
SELECT symbol_a, symbol_b, correlation FROM correlations"""


def _histogram(pool: str = "") -> str:
    """CTE ``histogram``: 50 bins over each pool's range, stacked by symbol."""
    pk = f"{pool}, " if pool else ""
    by = f"PARTITION BY {pool}, bin" if pool else "PARTITION BY bin"
    join_pool = f"USING ({pool})" if pool else "ON TRUE"
    return f"""
valid AS (SELECT {pk}symbol, daily_return AS x FROM returns WHERE k IS NOT NULL),
pool_range AS (
    SELECT {pk}
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM valid {"GROUP BY " + pool if pool else ""}
),
ranged AS (SELECT *, (hi - lo) / 50.0 AS w FROM pool_range),
binned AS (
    SELECT {"v." + pool + ", " if pool else ""}v.symbol,
           len(list_filter(range(1, 50), lambda j: v.x >= r.lo + j * r.w)) AS bin
    FROM valid v JOIN ranged r {join_pool}
),
counts AS (SELECT {pk}symbol, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
    SELECT {"s." + pool + ", " if pool else ""}s.symbol, b.bin, r.lo, r.w
    FROM (SELECT DISTINCT {pk}symbol FROM valid) s
    JOIN ranged r {join_pool}
    CROSS JOIN (SELECT CAST(range AS BIGINT) AS bin FROM range(0, 50)) b
),
histogram AS (
    SELECT {"g." + pool + ", " if pool else ""}g.symbol, CAST(g.bin AS INTEGER) AS bin,
        g.lo + g.bin * g.w AS bin_low, g.lo + g.bin * g.w + g.w AS bin_high,
        CAST(coalesce(c.n, 0) AS BIGINT) AS n,
        CAST(sum(coalesce(c.n, 0)) OVER ({by.replace("bin", "g.bin").replace(pool, "g." + pool) if pool else "PARTITION BY g.bin"}
             ORDER BY g.symbol ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stacked_n
    FROM grid g LEFT JOIN counts c
      ON {"c." + pool + " = g." + pool + " AND " if pool else ""}c.symbol = g.symbol AND c.bin = g.bin
)"""


RETURN_HISTOGRAM = _with(BARS, _returns(), _histogram()) + """
SELECT symbol, bin, bin_low, bin_high, n, stacked_n FROM histogram"""

RETURN_KDE = _with(BARS, _returns()) + """,
valid AS (SELECT symbol, daily_return AS x, k FROM returns WHERE k IS NOT NULL),
pool_range AS (SELECT min(x) AS lo, max(x) AS hi FROM valid),
series AS (
    SELECT symbol, n, sd, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM (
        SELECT symbol, count(k) AS n,
            CASE WHEN count(k) >= 2 THEN sqrt(greatest(CAST(count(k) * sum(k * k) - sum(k) * sum(k) AS DOUBLE), 0.0)
                 / (CAST(count(k) AS DOUBLE) * (CAST(count(k) AS DOUBLE) - 1.0))) / 100.0 END AS sd
        FROM valid GROUP BY symbol)
    WHERE sd > 0
),
grid AS (
    SELECT CAST(range AS INTEGER) AS grid_index, lo + range * (hi - lo) / 199.0 AS gx, lo, hi
    FROM pool_range CROSS JOIN range(0, 200)
)
SELECT s.symbol, g.grid_index, g.gx AS x,
    sum(exp(-((g.gx - v.x) / s.h) * ((g.gx - v.x) / s.h) / 2.0)) / (s.n * s.h * sqrt(2.0 * pi())) AS density,
    sum(exp(-((g.gx - v.x) / s.h) * ((g.gx - v.x) / s.h) / 2.0)) / (s.n * s.h * sqrt(2.0 * pi()))
        * s.n * (g.hi - g.lo) / 50.0 AS scaled_count
FROM series s JOIN valid v USING (symbol) CROSS JOIN grid g
GROUP BY s.symbol, g.grid_index, g.gx, g.lo, g.hi, s.n, s.h"""

SYMBOL_RISK_SUMMARY = _with(
    BARS, _returns(), _running(), _annual(), _episodes(), _snapshot(), _moments(), _quantiles()
) + """,
counts AS (SELECT symbol, count(*) AS bars FROM bars GROUP BY symbol)
SELECT c.symbol, CAST(c.bars AS BIGINT) AS bars, a.annual_return, a.annual_volatility, a.sharpe_ratio,
    e.max_drawdown_pct, e.peak_date, e.trough_date, e.recovery_date,
    s.daily_vol_20, s.daily_vol_100, m.mean_return, m.stddev_return, q.q01, q.q99
FROM counts c
JOIN annual a USING (symbol)
JOIN episodes e USING (symbol)
JOIN snapshot s USING (symbol)
JOIN moments m USING (symbol)
LEFT JOIN quantiles q USING (symbol)"""

# Stored rows, selections and volume.

PRICE_COLUMNS = "trade_date, symbol, open, high, low, close, volume"

SCAN_PRICES = f"SELECT {PRICE_COLUMNS} FROM prices"

SYMBOL_HISTORY = f"SELECT {PRICE_COLUMNS} FROM prices WHERE symbol = 'VQZX'"

SYMBOL_PERIOD = f"""SELECT {PRICE_COLUMNS} FROM prices
WHERE symbol = 'VQZX' AND trade_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
ORDER BY trade_date"""

SYMBOLS_PERIOD = f"SELECT {PRICE_COLUMNS} FROM prices ORDER BY trade_date, symbol"

DAILY_VOLUME_BY_MONTH = "SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month, volume FROM prices ORDER BY month"

MONTHLY_VOLUME = """SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month,
    CAST(sum(volume) AS BIGINT) AS monthly_volume
FROM prices GROUP BY ALL ORDER BY month, symbol"""

MONTHLY_VOLUME_BY_YEAR = """SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year,
    CAST(month(trade_date) AS INTEGER) AS month, CAST(sum(volume) AS BIGINT) AS monthly_volume
FROM prices GROUP BY ALL"""

MONTHLY_MEAN_VOLUME = """SELECT symbol, CAST(month(trade_date) AS INTEGER) AS month, avg(volume) AS mean_volume
FROM prices GROUP BY ALL"""

DEDUP_PRICE_TABLE = _with(BARS) + f"\nSELECT {PRICE_COLUMNS} FROM bars"

DUPLICATE_PRICE_KEYS = """SELECT trade_date, symbol, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT close) AS BIGINT) AS distinct_closes,
    bool_or(close IS NULL) AS has_null_close,
    count(DISTINCT (open, high, low, close, volume)) > 1 AS conflicting
FROM prices GROUP BY trade_date, symbol HAVING count(*) > 1"""

# Watchlist requests: one row per request and distinct normalised symbol.

REQUESTS = f"""
request_items AS (
    SELECT list_id, start_date, end_date, raw, pos
    FROM (SELECT list_id, start_date, end_date, unnest(symbols) AS raw,
                 unnest(range(len(symbols))) AS pos
          FROM watchlists
          WHERE end_date IS NULL OR start_date <= end_date)
    WHERE raw IS NOT NULL
),
requests AS (
    SELECT list_id, start_date, end_date, symbol,
           CAST(row_number() OVER (PARTITION BY list_id ORDER BY first_pos) - 1 AS INTEGER) AS list_pos
    FROM (SELECT list_id, start_date, end_date, upper(trim(raw, {WHITESPACE})) AS symbol, min(pos) AS first_pos
          FROM request_items GROUP BY ALL)
),
request_bars AS (
    SELECT r.list_id, b.*
    FROM requests r JOIN bars b
      ON b.symbol = r.symbol AND b.trade_date >= r.start_date
     AND (r.end_date IS NULL OR b.trade_date <= r.end_date)
)"""

_REQ = "list_id, symbol"


def _request_returns() -> str:
    return ",".join([BARS, REQUESTS, _returns(_REQ, "request_bars")])


WATCHLIST_RISK_PANEL = "WITH " + ",".join([_request_returns(), _running(_REQ), _annual(_REQ)]) + """
SELECT list_id,
    CAST(row_number() OVER (PARTITION BY list_id, symbol ORDER BY trade_date) - 1 AS BIGINT) AS row_index,
    trade_date, symbol, open, close, daily_return,
    annual_return, annual_volatility, sharpe_ratio,
    running_peak, drawdown_pct, running_min_close
FROM running JOIN annual USING (list_id, symbol)"""

WATCHLIST_ANNUAL_METRICS = "WITH " + ",".join([_request_returns(), _annual(_REQ)]) + """
SELECT list_id, symbol, annual_return, annual_volatility, sharpe_ratio FROM annual"""

WATCHLIST_RETURN_STATS = "WITH " + ",".join([_request_returns(), _moments(_REQ)]) + """
SELECT r.list_id, r.list_pos, r.symbol, m.mean_return, m.stddev_return, m.min_return, m.max_return
FROM requests r LEFT JOIN moments m USING (list_id, symbol)"""

WATCHLIST_RETURN_QUANTILES = "WITH " + ",".join([_request_returns(), _quantiles(_REQ)]) + """
SELECT list_id, symbol, q01, q99 FROM quantiles"""

WATCHLIST_RETURN_HISTOGRAM = "WITH " + ",".join([_request_returns(), _histogram("list_id")]) + """
SELECT list_id, symbol, bin, bin_low, bin_high, n, stacked_n FROM histogram"""

WATCHLIST_CORRELATIONS = "WITH " + ",".join([_request_returns(), _correlations("list_id")]) + """
SELECT list_id, symbol_a, symbol_b, correlation FROM correlations"""

WATCHLIST_DRAWDOWN_EPISODES = "WITH " + ",".join([_request_returns(), _running(_REQ), _episodes(_REQ)]) + f"""
SELECT list_id, symbol, {_EPISODE_COLUMNS} FROM episodes"""

WATCHLIST_VOLATILITY_SNAPSHOT = "WITH " + ",".join(
    [
        _request_returns(),
        """
accepted AS (
    SELECT * FROM returns r
    WHERE EXISTS (SELECT 1 FROM watchlists w
                  WHERE w.list_id = r.list_id AND (w.end_date IS NULL OR date_diff('day', w.start_date, w.end_date) >= 20))
)""",
        _snapshot(_REQ, "accepted"),
    ]
) + f"""
SELECT list_id, symbol, {_SNAPSHOT_COLUMNS} FROM snapshot"""

WATCHLIST_MONTHLY_VOLUME = "WITH " + REQUESTS.split(",\nrequest_bars AS")[0] + """
SELECT r.list_id, p.symbol, CAST(month(p.trade_date) AS INTEGER) AS month,
    CAST(sum(p.volume) AS BIGINT) AS monthly_volume
FROM requests r JOIN prices p
  ON p.symbol = r.symbol AND p.trade_date >= r.start_date AND (r.end_date IS NULL OR p.trade_date <= r.end_date)
GROUP BY ALL"""

WATCHLIST_REFUSED_REQUESTS = """SELECT list_id, start_date, end_date,
    format('range of {:d} days is under {:d}', CAST(date_diff('day', start_date, end_date) AS INTEGER), 20) AS reason
FROM watchlists WHERE end_date IS NOT NULL AND date_diff('day', start_date, end_date) < 20"""

# Landed payloads.

PAYLOAD_STATUS = """
CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
     WHEN list_contains(json_keys(payload), 'Time Series (Daily)') THEN 'ok'
     WHEN list_contains(json_keys(payload), 'Error Message') THEN 'api_error'
     WHEN list_contains(json_keys(payload), 'Note') THEN 'api_note'
     ELSE 'unexpected' END"""

CLASSIFY_PAYLOADS = f"""
WITH landed AS (SELECT DISTINCT ON (payload_seq) * FROM payloads),
classified AS (SELECT payload_seq, symbol, payload, {PAYLOAD_STATUS} AS status FROM landed)
SELECT payload_seq, symbol, status,
    CASE WHEN status = 'api_error' THEN json_extract_string(payload, '$."Error Message"')
         WHEN status = 'api_note' THEN json_extract_string(payload, '$."Note"') END AS message
FROM classified"""

LOAD_RAW_BARS = f"""
WITH cleaned AS (
    SELECT payload_seq, pos, upper(trim(symbol, {WHITESPACE})) AS symbol,
        CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime(trim(trade_date), '%Y-%m-%d')::DATE END AS trade_date,
        open, high, low, close, volume
    FROM raw_bars
)
SELECT trade_date, symbol, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, symbol ORDER BY payload_seq, pos) AS pick
    FROM cleaned WHERE trade_date IS NOT NULL AND year(trade_date) >= 1
) WHERE pick = 1"""

# Unrounded returns: simple (s) and log (r), NULL where a close is not positive and finite.
EXACT_RETURNS = """
exact_returns AS (
    SELECT *, ratio - 1 AS s, ln(ratio) AS r
    FROM (SELECT *, CASE WHEN close > 0 AND isfinite(close) AND prev > 0 AND isfinite(prev)
                         THEN close / prev END AS ratio
          FROM (SELECT *, lag(close) OVER (PARTITION BY {keys} ORDER BY trade_date) AS prev FROM {source}))
)"""

LOSS_LIMIT_BACKTEST = _with(BARS, EXACT_RETURNS.format(keys="symbol", source="bars")) + """,
limits AS (
    SELECT symbol, r, lead(r) OVER series IS NULL AS is_last,
        CASE WHEN count(*) OVER before = 252 THEN quantile_cont(r, 0.01) OVER before END AS loss_limit,
        CASE WHEN count(*) OVER with_it = 252 THEN quantile_cont(r, 0.01) OVER with_it END AS next_limit
    FROM exact_returns WHERE r IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date),
        before AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING),
        with_it AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT symbol, count(loss_limit) AS tested_days, count(*) FILTER (r < loss_limit - 1e-12) AS breaches,
    count(*) FILTER (r < loss_limit - 1e-12) / nullif(count(loss_limit), 0) AS breach_rate,
    max(loss_limit - r) FILTER (r < loss_limit - 1e-12) AS worst_excess,
    max(next_limit) FILTER (is_last) AS next_limit
FROM (SELECT DISTINCT symbol FROM bars) LEFT JOIN limits USING (symbol)
GROUP BY symbol"""

PERIOD_BARS = _with(BARS) + """,
numbers AS (
    SELECT symbol, trade_date, date_trunc('month', trade_date)::DATE AS period_start, volume,
        CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
        CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close
    FROM bars
),
periods AS (
    SELECT symbol, period_start, (array_agg(open ORDER BY trade_date) FILTER (open IS NOT NULL))[1] AS open,
        max(high) AS high, min(low) AS low, (array_agg(close ORDER BY trade_date) FILTER (close IS NOT NULL))[-1] AS close,
        CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
    FROM numbers GROUP BY ALL
)
SELECT *, CASE WHEN close > 0 AND isfinite(close) AND prev > 0 AND isfinite(prev) THEN ln(close / prev) END AS period_return
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY period_start) AS prev FROM periods)"""
PERIOD_BARS = f"SELECT * EXCLUDE (prev) FROM ({PERIOD_BARS})"

# Every market day of each symbol's listed span, then runs of days without a usable close.
PRICE_GAPS = """
WITH market AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day FROM (SELECT DISTINCT trade_date FROM prices)),
listed AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM prices GROUP BY symbol),
had AS (SELECT symbol, trade_date, bool_or(coalesce(close > 0 AND isfinite(close), false)) AS priced FROM prices GROUP BY ALL),
lacking AS (
    SELECT l.symbol, m.trade_date, m.day, h.priced IS NOT NULL AS has_row
    FROM listed l JOIN market m ON m.trade_date BETWEEN l.first_date AND l.last_date
    LEFT JOIN had h ON h.symbol = l.symbol AND h.trade_date = m.trade_date
    WHERE NOT coalesce(h.priced, false)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days, count(*) FILTER (has_row) AS unpriced_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run FROM lacking)
GROUP BY symbol, run"""

FETCH_SCALE_AUDIT = f"""
WITH cleaned AS (
    SELECT DISTINCT payload_seq, pos, upper(trim(symbol, {WHITESPACE})) AS symbol,
        try_strptime(trim(trade_date), '%Y-%m-%d')::DATE AS trade_date, close
    FROM raw_bars WHERE regexp_full_match(trim(trade_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
),
placed AS (
    SELECT *, row_number() OVER arrival AS place, first_value(close) OVER arrival AS first_close
    FROM cleaned WHERE trade_date IS NOT NULL AND year(trade_date) >= 1
    WINDOW arrival AS (PARTITION BY trade_date, symbol ORDER BY payload_seq, pos)
),
compared AS (
    SELECT *, CASE WHEN place > 1 AND close > 0 AND isfinite(close) AND first_close > 0 AND isfinite(first_close)
                   THEN close / first_close END AS ratio
    FROM placed
)
SELECT payload_seq, symbol, count(*) AS bars, count(ratio) AS compared,
    count(*) FILTER (ratio IS NOT NULL AND close <> first_close) AS differing, quantile_cont(ratio, 0.5) AS median_ratio,
    2 * count(*) FILTER (ratio IS NOT NULL AND close <> first_close) > count(ratio) AS rescaled
FROM compared GROUP BY payload_seq, symbol"""

_PORTFOLIO = "WITH " + ",".join([BARS, REQUESTS, EXACT_RETURNS.format(keys=_REQ, source="request_bars")]) + """,
portfolio AS (SELECT list_id, trade_date, avg(s) AS whole, count(s) AS n FROM exact_returns WHERE s IS NOT NULL GROUP BY ALL)"""

WATCHLIST_PORTFOLIO_PERFORMANCE = _PORTFOLIO + """,
value AS (
    SELECT *, ln(1 + whole) AS g, product(1 + whole) OVER (PARTITION BY list_id ORDER BY trade_date) AS v FROM portfolio
),
peaks AS (SELECT *, greatest(1.0, max(v) OVER (PARTITION BY list_id ORDER BY trade_date)) AS peak FROM value),
figures AS (
    SELECT list_id, count(*) AS days, arg_max(v, trade_date) - 1 AS total_return, avg(g) * 252 AS annual_return,
        stddev_samp(g) * sqrt(252) AS annual_volatility, min((v / peak - 1) * 100) AS max_drawdown_pct
    FROM peaks GROUP BY list_id
)
SELECT list_id, days, total_return, annual_return, annual_volatility,
    (annual_return - 0.0425) / nullif(annual_volatility, 0) AS sharpe_ratio, max_drawdown_pct
FROM figures"""

WATCHLIST_RISK_SHARES = _PORTFOLIO + """,
parts AS (
    SELECT r.list_id, r.symbol, p.whole, coalesce(e.s / p.n, 0) AS part, e.s
    FROM requests r JOIN portfolio p USING (list_id) LEFT JOIN exact_returns e USING (list_id, symbol, trade_date)
),
shares AS (
    SELECT list_id, symbol, stddev_samp(s) * sqrt(252) AS annual_volatility,
        CASE WHEN count(s) > 0 AND min(whole) < max(whole) THEN covar_samp(part, whole) / var_samp(whole) END AS risk_share
    FROM parts GROUP BY ALL
)
SELECT list_id, list_pos, symbol, annual_volatility, risk_share
FROM requests LEFT JOIN shares USING (list_id, symbol) ORDER BY list_id, list_pos"""


MARKET_EXPOSURE = _with(BARS, EXACT_RETURNS.format(keys="symbol", source="bars")) + """,
market AS (SELECT trade_date, avg(s) AS m FROM exact_returns WHERE s IS NOT NULL GROUP BY ALL),
days AS (SELECT symbol, s, m FROM exact_returns JOIN market USING (trade_date) WHERE s IS NOT NULL),
betas AS (
    SELECT symbol, count(*) AS days, CASE WHEN count(*) > 2 AND min(m) < max(m) THEN covar_samp(s, m) / var_samp(m) END AS beta,
        avg(s) AS mean_s, avg(m) AS mean_m, CASE WHEN min(s) < max(s) AND min(m) < max(m) THEN corr(s, m) END AS r
    FROM days GROUP BY symbol
),
own AS (SELECT symbol, stddev_samp(s - beta * m) * sqrt(252) AS own_volatility FROM days JOIN betas USING (symbol) GROUP BY symbol)
SELECT symbol, coalesce(days, 0) AS days, beta, (mean_s - 0.0425 / 252 - beta * (mean_m - 0.0425 / 252)) * 252 AS alpha,
    CASE WHEN beta IS NOT NULL THEN r * r END AS r_squared, own_volatility
FROM (SELECT DISTINCT symbol FROM bars) LEFT JOIN betas USING (symbol) LEFT JOIN own USING (symbol)"""

# Bars with the last usable close before each (p), then the factor that lies near p / close.
SPLIT_ADJUSTED_PRICES = """
WITH numbers AS (
    SELECT trade_date, symbol, volume, CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
        CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close
    FROM prices
),
bars AS (
    SELECT *, CASE WHEN close > 0 AND isfinite(close) THEN close END AS usable FROM numbers
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, symbol ORDER BY close NULLS LAST, open NULLS LAST, high NULLS LAST, low NULLS LAST, volume NULLS LAST) = 1
),
previous AS (
    SELECT *, last_value(usable IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM bars
),
factors AS (SELECT unnest([2, 3, 4, 5, 10, 20, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10, 1 / 20]::DOUBLE[]) AS f),
found AS (
    SELECT previous.*, coalesce(f, 1) AS split_factor FROM previous LEFT JOIN factors ON abs(ln(p / usable) - ln(f)) <= 0.1
),
shares AS (
    SELECT *, coalesce(product(split_factor) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS a FROM found
)
SELECT trade_date, symbol, open / a AS open, high / a AS high, low / a AS low, close / a AS close,
    CAST(round_even(volume * a, 0) AS BIGINT) AS volume, split_factor
FROM shares"""

VOLATILITY_WINDOW_BACKTEST = _with(BARS, EXACT_RETURNS.format(keys="symbol", source="bars")) + """,
numbered AS (
    SELECT symbol, r, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i, count(*) OVER (PARTITION BY symbol) AS n
    FROM exact_returns WHERE r IS NOT NULL
),
windows AS (SELECT unnest([20, 40, 60, 80, 100]) AS window_days),
errors AS (
    SELECT t.symbol, window_days, stddev_samp(o.r) FILTER (o.i <= t.i AND o.i > t.i - window_days) - stddev_samp(o.r) FILTER (o.i > t.i) AS error
    FROM numbered t CROSS JOIN windows JOIN numbered o ON o.symbol = t.symbol AND o.i BETWEEN t.i - 99 AND t.i + 20
    WHERE t.i BETWEEN 100 AND t.n - 20
    GROUP BY t.symbol, t.i, window_days
),
figures AS (
    SELECT symbol, window_days, count(error) AS tests, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
    FROM (SELECT DISTINCT symbol FROM bars) CROSS JOIN windows LEFT JOIN errors USING (symbol, window_days) GROUP BY ALL
),
best AS (
    SELECT symbol, min(window_days) AS best_days
    FROM figures JOIN (SELECT symbol, min(rmse) AS lowest FROM figures GROUP BY symbol) USING (symbol) WHERE rmse <= lowest + 1e-8 GROUP BY symbol
)
SELECT symbol, window_days, tests, mean_error, rmse, coalesce(window_days = best_days, false) AS best FROM figures LEFT JOIN best USING (symbol)"""

# Each candidate's returns computed anew over each request's range.
WATCHLIST_DIVERSIFIERS = _PORTFOLIO + """,
spans AS (SELECT DISTINCT list_id, start_date, end_date FROM requests),
others AS (
    SELECT s.list_id, b.symbol, b.trade_date, b.close, lag(b.close) OVER (PARTITION BY s.list_id, b.symbol ORDER BY b.trade_date) AS prev
    FROM spans s JOIN bars b ON b.trade_date >= s.start_date AND (s.end_date IS NULL OR b.trade_date <= s.end_date)
    WHERE NOT EXISTS (FROM requests r WHERE r.list_id = s.list_id AND r.symbol = b.symbol)
),
pairs AS (
    SELECT list_id, symbol, close / prev - 1 AS s, whole FROM others JOIN portfolio USING (list_id, trade_date)
    WHERE close > 0 AND isfinite(close) AND prev > 0 AND isfinite(prev)
),
lengths AS (SELECT list_id, count(*) AS days FROM portfolio GROUP BY list_id),
found AS (
    SELECT list_id, symbol, covar_samp(s, whole) / stddev_samp(s) / stddev_samp(whole) AS correlation, count(*) AS shared_days, any_value(days) AS days
    FROM pairs JOIN lengths USING (list_id) GROUP BY list_id, symbol
    HAVING min(s) < max(s) AND min(whole) < max(whole) AND count(*) >= 20
)
SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY correlation, symbol) AS INTEGER) AS rank, symbol, correlation, shared_days
FROM found WHERE shared_days >= 0.9 * days QUALIFY rank <= 5"""


def all_sql() -> dict[str, str]:
    """Reference statements by job name."""
    return {
        "scan_prices": SCAN_PRICES,
        "symbol_history": SYMBOL_HISTORY,
        "symbol_period": SYMBOL_PERIOD,
        "symbols_period": SYMBOLS_PERIOD,
        "open_close_span": OPEN_CLOSE_SPAN,
        "daily_log_return": DAILY_LOG_RETURN,
        "running_peak": RUNNING_PEAK,
        "drawdown": DRAWDOWN,
        "running_min_close": RUNNING_MIN_CLOSE,
        "annual_return": ANNUAL_RETURN,
        "annual_volatility": ANNUAL_VOLATILITY,
        "sharpe_ratio": ANNUAL_METRICS,
        "risk_profile": RISK_PROFILE,
        "risk_panel": RISK_PANEL,
        "symbol_risk_summary": SYMBOL_RISK_SUMMARY,
        "max_drawdown_trough": MAX_DRAWDOWN_TROUGH,
        "drawdown_peak_date": DRAWDOWN_PEAK_DATE,
        "drawdown_recovery": DRAWDOWN_RECOVERY,
        "max_drawdown_episode": MAX_DRAWDOWN_EPISODE,
        "rolling_volatility": ROLLING_VOLATILITY,
        "volatility_snapshot": VOLATILITY_SNAPSHOT,
        "daily_volatility_long": DAILY_VOLATILITY_LONG,
        "annual_volatility_long": ANNUAL_VOLATILITY_LONG,
        "return_stats": RETURN_STATS,
        "return_quantiles": RETURN_QUANTILES,
        "return_histogram": RETURN_HISTOGRAM,
        "return_kde": RETURN_KDE,
        "return_correlation": RETURN_CORRELATION,
        "daily_volume_by_month": DAILY_VOLUME_BY_MONTH,
        "monthly_volume": MONTHLY_VOLUME,
        "monthly_volume_by_year": MONTHLY_VOLUME_BY_YEAR,
        "monthly_mean_volume": MONTHLY_MEAN_VOLUME,
        "watchlist_risk_panel": WATCHLIST_RISK_PANEL,
        "watchlist_annual_metrics": WATCHLIST_ANNUAL_METRICS,
        "watchlist_return_stats": WATCHLIST_RETURN_STATS,
        "watchlist_return_quantiles": WATCHLIST_RETURN_QUANTILES,
        "watchlist_return_histogram": WATCHLIST_RETURN_HISTOGRAM,
        "watchlist_correlations": WATCHLIST_CORRELATIONS,
        "watchlist_drawdown_episodes": WATCHLIST_DRAWDOWN_EPISODES,
        "watchlist_volatility_snapshot": WATCHLIST_VOLATILITY_SNAPSHOT,
        "watchlist_refused_requests": WATCHLIST_REFUSED_REQUESTS,
        "watchlist_monthly_volume": WATCHLIST_MONTHLY_VOLUME,
        "classify_payloads": CLASSIFY_PAYLOADS,
        "load_raw_bars": LOAD_RAW_BARS,
        "dedup_price_table": DEDUP_PRICE_TABLE,
        "duplicate_price_keys": DUPLICATE_PRICE_KEYS,
        "loss_limit_backtest": LOSS_LIMIT_BACKTEST,
        "period_bars": PERIOD_BARS,
        "price_gaps": PRICE_GAPS,
        "fetch_scale_audit": FETCH_SCALE_AUDIT,
        "watchlist_portfolio_performance": WATCHLIST_PORTFOLIO_PERFORMANCE,
        "watchlist_risk_shares": WATCHLIST_RISK_SHARES,
        "market_exposure": MARKET_EXPOSURE,
        "split_adjusted_prices": SPLIT_ADJUSTED_PRICES,
        "volatility_window_backtest": VOLATILITY_WINDOW_BACKTEST,
        "watchlist_diversifiers": WATCHLIST_DIVERSIFIERS,
    }

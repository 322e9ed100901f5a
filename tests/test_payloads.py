"""Payload classification, flattening, auditing and the fault summary,
checked against a plain-Python reading of the same bodies.

The Python side parses each body with :mod:`json` and applies the rules
field by field; the Spark side parses with ``from_json`` and checks with
``try_cast``.  Both run over the landed payloads of the test tables and over
a few bodies made up here."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from frames import frames_differ
from pricelab.schema import PAYLOAD_SCHEMA
from pricelab.sources.tables import read_table

SERIES = "Time Series (Daily)"
WS = " \t\n\r\x0b\x0c"


def _body(text):
    try:
        body = json.loads(text)
    except (ValueError, TypeError):
        return None
    return body if isinstance(body, dict) else None


def _status(text):
    body = _body(text)
    if body is None:
        return "malformed", None
    if SERIES in body:
        return "ok", None
    if "Error Message" in body:
        return "api_error", body["Error Message"]
    if "Note" in body:
        return "api_note", body["Note"]
    return "unexpected", None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _finite(v):
    if v is None:
        return False
    try:
        return math.isfinite(float(v))
    except ValueError:
        return False


def _date(raw):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
        return None
    try:
        return dt.datetime.strptime(raw, "%Y-%m-%d").date()
    except ValueError:
        return None


def _bars(rows):
    """(payload_seq, pos, symbol, raw_date, date, open, high, low, close, volume, issue) per entry."""
    out = []
    for seq, symbol, text in rows:
        body = _body(text)
        if body is None or SERIES not in body or not isinstance(body[SERIES], dict):
            continue
        for pos, (raw, fields) in enumerate(body[SERIES].items()):
            fields = {k: _text(v) for k, v in fields.items()}
            adjusted = "5. adjusted close" in fields
            close = fields.get("5. adjusted close" if adjusted else "4. close")
            vkey = "6. volume" if adjusted else "5. volume"
            vol_text = fields.get(vkey)
            date = _date(raw)
            prices_ok = all(_finite(fields.get(k)) for k in ("1. open", "2. high", "3. low"))
            prices_ok = prices_ok and (close is None or _finite(close))
            whole = vol_text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", vol_text) is not None
            if date is None:
                issue = "bad_date"
            elif not prices_ok:
                issue = "bad_price"
            elif vkey in fields and not whole:
                issue = "bad_volume"
            elif close is None:
                issue = "missing_close"
            else:
                issue = None
            num = lambda k: float(fields[k]) if _finite(fields.get(k)) else None
            out.append(
                dict(
                    payload_seq=seq, pos=pos, symbol=symbol.strip(WS).upper(), raw_date=raw, trade_date=date,
                    open=num("1. open"), high=num("2. high"), low=num("3. low"),
                    close=float(close) if _finite(close) else None,
                    volume=int(vol_text) if whole else 0, issue=issue,
                )
            )
    return pd.DataFrame(out)


def _distinct_rows(payloads):
    pdf = payloads.select("payload_seq", "symbol", "payload").toPandas().drop_duplicates("payload_seq")
    return list(pdf.itertuples(index=False, name=None))


# Bodies made up for the test: a plain and an adjusted series with faulty
# entries, an error, a rate-limit note, other objects and broken text.
MADE_UP = [
    (1, " abc", json.dumps({"Meta Data": {}, SERIES: {
        "2024-01-03": {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10.5", "5. volume": "100"},
        "2024-01-02": {"1. open": "10", "2. high": "nan", "3. low": "9", "4. close": "10", "5. volume": "100"},
        "2024-02-30": {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10", "5. volume": "100"},
        "2024-01-01": {"1. open": "10", "2. high": "11", "3. low": "9", "5. volume": "7"},
        "2023-12-29": {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10", "5. volume": "12.5"},
        "2023-12-28": {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10"},
        "20231227": {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10", "5. volume": "1"},
    }})),
    (2, "Abc\t", json.dumps({SERIES: {
        "2024-01-03": {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5",
                       "5. adjusted close": "0.75", "6. volume": "5000000000", "7. dividend amount": "0",
                       "8. split coefficient": "1"},
        "2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5",
                       "5. adjusted close": None, "6. volume": ""},
        "2024-01-01": {"2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. adjusted close": "1",
                       "6. volume": "3"},
        "2023-12-29": {"1. open": "1", "2. high": "Infinity", "3. low": "0.5", "4. close": "1.5",
                       "5. adjusted close": "1", "6. volume": "3"},
    }})),
    (3, "XYZ", json.dumps({"Error Message": "Invalid API call.", "Note": "also a note"})),
    (4, "XYZ", json.dumps({"Note": "Thank you for using the API; the call frequency is limited."})),
    (5, "XYZ", json.dumps({"Information": "premium endpoint"})),
    (6, "XYZ", "{}"),
    (7, "XYZ", "<html><body>Bad gateway</body></html>"),
    (8, "XYZ", '{"Meta Data": {"1. Information": "Daily Prices"}, "Time Series (Daily)": {"2024-01-0'),
    (9, "XYZ", "[]"),
    (10, "XYZ", "null"),
    (11, "XYZ", json.dumps({"Meta Data": {}, SERIES: {}})),
    (11, "XYZ", json.dumps({"Meta Data": {}, SERIES: {}})),
]


@pytest.fixture(scope="module", params=["made_up", "landed"])
def landed(request, spark, sf_mid):
    if request.param == "made_up":
        ts = dt.datetime(2024, 1, 4, 22, 0)
        df = spark.createDataFrame([(s, sym, ts, p) for s, sym, p in MADE_UP], PAYLOAD_SCHEMA)
    else:
        df = read_table(spark, sf_mid, "payloads")
    return df, _distinct_rows(df)


def test_ingest_appends_first_arrivals(spark, sf_mid, scratch):
    from pricelab.sources import loading

    df = read_table(spark, sf_mid, "payloads")
    bars = _bars(_distinct_rows(df))
    kept = bars[bars["issue"].isna() | (bars["issue"] == "missing_close")]
    first = kept.sort_values(["payload_seq", "pos"]).drop_duplicates(["trade_date", "symbol"], keep="first")
    cols = ["trade_date", "symbol", "open", "high", "low", "close", "volume"]
    target, quarantine = f"{scratch}/prices", f"{scratch}/quarantine"
    report = loading.ingest_payloads(df, target, quarantine)
    assert report.status == "loaded" and report.rows_written == len(first)
    assert sum(report.details["payloads"].values()) == df.select("payload_seq").distinct().count()
    got = spark.read.parquet(target).toPandas()
    assert frames_differ(got, first[cols].reset_index(drop=True)) is None, frames_differ(got, first[cols])
    assert spark.read.parquet(quarantine).count() == int(bars["issue"].notna().sum())


def _one_series(spark, body):
    rows = [(1, "abc", body), (1, "abc", body)]
    return spark.createDataFrame(rows, "payload_seq bigint, symbol string, payload string")

"""Brute-force Python versions of the trade rules, used to test the Spark jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re
from collections import defaultdict

_DEC = re.compile(r"[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*")
MAX_MS = 9223372036854


def _tag(x):
    return ("num", x)


def load(text: str):
    return json.loads(text, parse_float=_tag, parse_int=_tag, parse_constant=_tag)


def member_text(x, plain=None):
    if x is None:
        return None
    if isinstance(x, tuple):
        return x[1]
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(plain, separators=(",", ":"))


def number(text):
    """(value, refused)"""
    if text is None or text.strip(" \t\r\n") in ("", "NaN"):
        return None, False
    m = _DEC.fullmatch(text)
    if not m:
        return None, True
    return float(m.group(1)), False


def epoch_ms(text):
    if text is None:
        return None
    m = _DEC.fullmatch(text)
    if not m:
        return None
    d = decimal.Decimal(m.group(1))
    if d != d.to_integral_value() or abs(d) > MAX_MS:
        return None
    return int(d)


def decode(value: bytes):
    """(is_object, s, p, t, v) texts of one message."""
    try:
        text = value.decode("utf-8")
        obj, plain = load(text), json.loads(text)
    except Exception:
        obj = plain = None
    if not isinstance(obj, dict):
        return False, None, None, None, None
    return (True,) + tuple(member_text(obj.get(k), plain.get(k)) for k in "sptv")


def normalize(value: bytes):
    """(reason, s, p, t, v)"""
    ok, s, p, t, v = decode(value)
    if not ok:
        return ("malformed", None, None, None, None)
    if s is None:
        return ("no_symbol", None, None, None, None)
    ms = epoch_ms(t)
    if ms is None:
        return ("bad_time", None, None, None, None)
    pn, bad_p = number(p)
    vn, bad_v = number(v)
    if bad_p or bad_v:
        return ("bad_number", None, None, None, None)
    return (None, s, pn, ms, vn)


def frame_kind(value: str):
    """(kind, n_trades)"""
    try:
        obj = json.loads(value)
    except Exception:
        return "malformed", 0
    if not isinstance(obj, dict) or "type" not in obj:
        return "invalid", 0
    if obj["type"] == "trade":
        if not isinstance(obj.get("data"), list):
            return "invalid", 0
        return "trade", len(obj["data"])
    if obj["type"] == "ping":
        return "ping", 0
    return "unknown", 0


def minute(t: int) -> int:
    return t - (t % 60000)


def instant(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def bars(trades):
    """trades: (s, t, order, p, v); returns {(s, minute): (open, high, low, close, volume)}."""
    groups = defaultdict(list)
    for s, t, order, p, v in trades:
        if s is None or t is None:
            continue
        groups[(s, minute(t))].append((t, order, p, v))
    out = {}
    for key, rows in groups.items():
        priced = [r for r in rows if r[2] is not None and not math.isnan(r[2])]
        if not priced:
            continue
        volume = sum(decimal.Decimal(repr(r[3])) for r in rows if r[3] is not None and not math.isnan(r[3]))
        first = min(priced, key=lambda r: (r[0], r[1]))
        last = max(priced, key=lambda r: (r[0], r[1]))
        out[key] = (first[2], max(r[2] for r in priced), min(r[2] for r in priced), last[2], float(volume))
    return out


_Q = decimal.Decimal("0.0001")
PRICE_LIMIT = decimal.Decimal("999999.9999")
VOLUME_LIMIT = decimal.Decimal("99999999999.9999")


def stored_value(x: float, limit: decimal.Decimal):
    d = decimal.Decimal(repr(x)).quantize(_Q, rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) <= limit else None


def storable(computed):
    out = {}
    for (s, m), (o, h, lo, c, v) in computed.items():
        vals = [stored_value(x, PRICE_LIMIT) for x in (o, h, lo, c)] + [stored_value(v, VOLUME_LIMIT)]
        if None in vals or len(s) > 50:
            continue
        out[(s, m)] = tuple(vals)
    return out

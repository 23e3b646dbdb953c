"""Plain-Python decoders of tick messages, one record at a time, to check the Spark decoders against.

They follow the documented rules directly with the standard ``json`` module,
which reads bare NaN and Infinity as numbers and rejects single quotes.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INFINITY = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)


def iso_time(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:][:6].ljust(6, "0")
    try:
        t = _dt.datetime(y, mo, d, h, mi, s, int(frac))
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * _dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def _parse(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def clean(value: bytes | None):
    """(symbol, price, event_time, reason) under the cleaner's rules."""
    obj = _parse(value)
    if obj is None:
        return None, None, None, "not_object"
    s = obj.get("symbol")
    symbol = s if isinstance(s, str) else (repr(s) if _is_number(s) else None)
    p = obj.get("price")
    price = None
    if _is_number(p):
        price = float(p)
    elif isinstance(p, str):
        t = p.strip()
        if DECIMAL.match(t) or INFINITY.match(t):
            price = float(t)
    if price is not None and math.isnan(price):
        price = None
    event_time = iso_time(obj.get("event_time"))
    if symbol is None:
        return None, None, None, "bad_symbol"
    if price is None:
        return None, None, None, "bad_price"
    if event_time is None:
        return None, None, None, "bad_time"
    return symbol, price, event_time, None


def lenient(value: bytes | None):
    """(symbol, price, event_time) as text; None for missing, null or a non-object value."""
    obj = _parse(value)
    if obj is None:
        return None, None, None

    def text(x):
        if x is None:
            return None
        if isinstance(x, bool):
            return "true" if x else "false"
        if isinstance(x, str):
            return x
        if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
            return "NaN" if math.isnan(x) else ("Infinity" if x > 0 else "-Infinity")
        if _is_number(x):
            return repr(x)
        return json.dumps(x, separators=(",", ":"), ensure_ascii=False)

    return text(obj.get("symbol")), text(obj.get("price")), text(obj.get("event_time"))

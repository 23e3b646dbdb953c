"""Parse prices and event times from text, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'yyyy-MM-ddTHH:mm:ss', an optional fraction, an optional 'Z' or +hh:mm / -hh:mm.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# A decimal number, optionally signed and with an exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Infinity words accepted in price text (letter case ignored).
INFINITY_WORD = r"^(?i)[+-]?(inf|infinity)$"
NAN_WORD = r"^(?i)[+-]?nan$"
# Leading or trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def iso_event_time(text: Column) -> Column:
    """UTC instant from ISO-8601 text; null for anything else or an impossible date.

    Text without an offset is read as UTC whatever the session zone is, because
    the 'Z' is added before the cast.
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def decimal_or_infinity(text: Column) -> Column:
    """Price from text holding a decimal number or an infinity word; null otherwise (NaN too)."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_NUMBER) | t.rlike(INFINITY_WORD), t.try_cast("double"))


def decimal_nan_or_infinity(text: Column) -> Column:
    """Price from text holding a decimal number, NaN or an infinity word, letter case ignored."""
    t = strip_space(text)
    return (F.when(t.rlike(NAN_WORD), F.lit(float("nan")))
            .when(t.rlike(DECIMAL_NUMBER) | t.rlike(INFINITY_WORD), t.try_cast("double")))


def is_nan_or_infinite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))

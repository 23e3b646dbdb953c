"""Rounding and display formats used by the dashboard views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def round_price(x: Column, places: int = 5) -> Column:
    """Scale, round half to even in double arithmetic, scale back: rint(x * 10^p) / 10^p."""
    scale = F.lit(float(10 ** places))
    return F.rint(x * scale) / scale


def seconds_text(ts: Column) -> Column:
    """Event time as 'yyyy-MM-dd HH:mm:ss' in the session zone; the fraction is cut off."""
    return F.date_format(ts, SECONDS_FORMAT)


def utc_label(ts: Column) -> Column:
    """Headline form of an event time: seconds plus ' UTC', or 'No data yet'."""
    return F.coalesce(F.concat(seconds_text(ts), F.lit(" UTC")), F.lit("No data yet"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)

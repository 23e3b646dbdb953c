"""Decode tick messages and quote bodies, and encode ticks as JSON messages.

Three readings of a JSON payload are offered, because the consumers of the
log treat bad data differently:

* strict: the streaming window job's fixed schema. Every record yields a row;
  what does not fit becomes null.
* lenient text: the three fields as untyped text, kept with the record.
* clean: typed, validated tick fields plus the first reason a record fails.

Token types (string, number, boolean, object) come from parsing the fields
as VARIANT, so a quoted "12.5" is told apart from the number 12.5 without a
second pass over the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetape.functions.parsing import (
    decimal_nan_or_infinity,
    decimal_or_infinity,
    is_nan_or_infinite,
    iso_event_time,
)

STRICT_SCHEMA = "symbol STRING, price DOUBLE, event_time STRING"
TYPED_SCHEMA = "symbol VARIANT, price VARIANT, event_time VARIANT, _corrupt_record STRING"
QUOTE_SCHEMA = "symbol VARIANT, price VARIANT, _corrupt_record STRING"
# Options of a standard JSON reader: bare NaN and Infinity are numbers, single quotes are invalid.
STANDARD_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt_record"}
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Record-level rejection reasons of the cleaner, in the order they are tested.
NOT_OBJECT, BAD_SYMBOL, BAD_PRICE, BAD_TIME = "not_object", "bad_symbol", "bad_price", "bad_time"
# Quote response rejection reasons, in the order they are tested.
TRANSPORT_ERROR, HTTP_ERROR, NOT_JSON, NO_SYMBOL = "transport_error", "http_error", "not_json", "no_symbol"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` refers to it.

    Written out, each field taken from parsed JSON would parse the text again.
    """
    return F.transform(F.array(value), use)[0]


def message_text(value: Column) -> Column:
    """UTF-8 text of a binary message value."""
    return value.cast("string")


# An object without others inside, and all strings of a text.
_FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*$"
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'


def whole_json(text: Column) -> Column:
    """``text``, or null where Spark's reader would take what is not JSON for an object.

    The reader stops at the end of the first value, whatever follows, and reads
    bare ``INF`` and ``+Infinity`` as numbers. So the text must be one value: as an
    array's content it gives one element, and two with another one behind it. (If it
    closed the array itself, what comes behind would not count.)
    """
    def elements(rest: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit("["), text, F.lit(rest)), "array<string>"))

    one = F.when(text.rlike(_FLAT_OBJECT), True).otherwise((elements("]") == 1) & (elements(",0]") == 2))
    odd_number = (text.contains("INF") | text.contains("+Inf")) & F.regexp_replace(text, _STRINGS, "").rlike(r"INF|\+Inf")
    return F.when(one & ~odd_number, text)


def kind(v: Column) -> Column:
    """JSON type of a VARIANT field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'OBJECT<...>', 'VOID'."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return kind(v).rlike(_NUMBER_KIND)


def is_string(v: Column) -> Column:
    return kind(v) == "STRING"


def variant_text(v: Column) -> Column:
    """Untyped text of a field: string content, 'true'/'false', number text, or JSON of a nested value."""
    k = kind(v)
    return (F.when(v.isNull() | (k == "VOID"), F.lit(None).cast("string"))
            .when(k == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(v.cast("string")))


# ---------------------------------------------------------------- strict


def strict_fields(text: Column, on_bad_time: str = "null") -> Column:
    """Struct (symbol, price, event_time) under the streaming job's fixed schema.

    symbol: a string as is, a number as its text. price: a JSON number,
    including bare NaN and +/-Infinity; a quoted value is null. event_time: an
    ISO-8601 string, else null. With ``on_bad_time="error"`` the struct also
    holds ``_guard``, which fails the query on an event_time string that is
    not a valid date-time; filter on it so the check runs however the rows
    are consumed (a projection of an unused column would be pruned away).
    """
    if on_bad_time not in ("null", "error"):
        raise ValueError("on_bad_time must be 'null' or 'error'")
    return once(F.from_json(whole_json(text), STRICT_SCHEMA), lambda j: _strict_fields(text, j, on_bad_time))


def _strict_fields(text: Column, j: Column, on_bad_time: str) -> Column:
    raw_price = j.getField("price")
    # The typed reader also turns the quoted words "NaN" and "Infinity" into numbers;
    # only those rare rows are parsed again to see whether the token was a string.
    price_token = F.from_json(text, "price VARIANT").getField("price")
    price = (F.when(is_nan_or_infinite(raw_price), F.when(kind(price_token) == "DOUBLE", raw_price))
             .otherwise(raw_price))
    time_text = j.getField("event_time")
    event_time = iso_event_time(time_text)
    fields = [j.getField("symbol").alias("symbol"), price.alias("price"),
              event_time.cast("timestamp").alias("event_time")]
    if on_bad_time == "error":
        time_token = F.from_json(text, "event_time VARIANT").getField("event_time")
        unparseable = time_text.isNotNull() & event_time.isNull() & is_string(time_token)
        # A guard for a filter: true for every record, or the error that ends the query.
        guard = F.when(unparseable, F.raise_error(
            F.concat(F.lit("unparseable event_time in tick message: "), time_text))).otherwise(F.lit(True))
        fields.append(guard.alias("_guard"))
    return F.struct(*fields)


# ---------------------------------------------------------------- lenient and clean


def typed_fields(text: Column) -> Column:
    """The three fields as VARIANT plus ``_corrupt_record``, under standard JSON rules."""
    return F.from_json(whole_json(text), TYPED_SCHEMA, STANDARD_JSON)


def is_json_object(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNotNull() & parsed.getField("_corrupt_record").isNull()


def lenient_fields(text: Column) -> Column:
    """Struct of the three fields as untyped text; all null unless the value is a JSON object."""
    def fields(j: Column) -> Column:
        ok = is_json_object(text, j)
        return F.struct(*(F.when(ok, variant_text(j.getField(name))).alias(name) for name in ("symbol", "price", "event_time")))

    return once(typed_fields(text), fields)


def clean_fields(text: Column) -> Column:
    """Struct (symbol, price, event_time, reason) under the cleaner's rules.

    symbol: a string kept exactly ('' allowed) or a number as its text.
    price: a number, or a string holding a decimal number or an infinity word;
    NaN, booleans, null and other text are unusable. event_time: an ISO-8601
    string. ``reason`` is null for a usable tick, else the first failed rule.
    """
    return once(once(typed_fields(text), lambda j: _clean_values(text, j)), _judged)


def _clean_values(text: Column, j: Column) -> Column:
    ok = is_json_object(text, j)
    s, p, t = j.getField("symbol"), j.getField("price"), j.getField("event_time")
    symbol = (F.when(is_string(s), F.variant_get(s, "$", "string"))
              .when(is_number(s), s.cast("string")))
    price = (F.when(is_number(p), F.variant_get(p, "$", "double"))
             .when(is_string(p), decimal_or_infinity(F.variant_get(p, "$", "string"))))
    price = F.when(~F.isnan(price), price)
    event_time = F.when(is_string(t), iso_event_time(F.variant_get(t, "$", "string")))
    return F.struct(ok.alias("ok"), F.when(ok, symbol).alias("symbol"), F.when(ok, price).alias("price"),
                    F.when(ok, event_time).cast("timestamp").alias("event_time"))


def _judged(tick: Column) -> Column:
    symbol, price, event_time = (tick.getField(name) for name in ("symbol", "price", "event_time"))
    reason = (F.when(~tick.getField("ok"), F.lit(NOT_OBJECT))
              .when(symbol.isNull(), F.lit(BAD_SYMBOL))
              .when(price.isNull(), F.lit(BAD_PRICE))
              .when(event_time.isNull(), F.lit(BAD_TIME)))
    return F.struct(symbol.alias("symbol"), price.alias("price"), event_time.alias("event_time"), reason.alias("reason"))


# ---------------------------------------------------------------- quotes


def quote_fields(status: Column, body: Column) -> Column:
    """Struct (symbol, price, reason) for a captured price-service response.

    A response yields a tick when its status is below 400 and its body is a
    JSON object with a string symbol and a price that is a number or text
    holding a decimal number, NaN or an infinity word.
    """
    return once(F.from_json(whole_json(body), QUOTE_SCHEMA, STANDARD_JSON), lambda j: _quote_fields(status, body, j))


def _quote_fields(status: Column, body: Column, j: Column) -> Column:
    ok = is_json_object(body, j)
    s, p = j.getField("symbol"), j.getField("price")
    symbol = F.when(is_string(s), F.variant_get(s, "$", "string"))
    price = (F.when(is_number(p), F.variant_get(p, "$", "double"))
             .when(is_string(p), decimal_nan_or_infinity(F.variant_get(p, "$", "string"))))
    reason = (F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
              .when(status >= 400, F.lit(HTTP_ERROR))
              .when(~ok, F.lit(NOT_JSON))
              .when(symbol.isNull(), F.lit(NO_SYMBOL))
              .when(price.isNull(), F.lit(BAD_PRICE)))
    return F.struct(symbol.alias("symbol"), price.alias("price"), reason.alias("reason"))


# ---------------------------------------------------------------- encode

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_stamp(ts: Column) -> Column:
    """ISO-8601 text with six fraction digits and no offset, in the session zone (UTC)."""
    return F.date_format(ts, ISO_MICROS)


def encode_tick(symbol: Column, price: Column, event_time: Column) -> Column:
    """UTF-8 JSON message {"symbol", "event_time", "price"}; null fields are left out.

    NaN and infinite prices are written as the bare words NaN, Infinity and
    -Infinity, which is how the log's readers expect them.
    """
    doc = F.to_json(F.struct(symbol.alias("symbol"), iso_stamp(event_time).alias("event_time"),
                             price.alias("price")))
    doc = F.regexp_replace(doc, r'"price":"(NaN|Infinity|-Infinity)"\}$', '"price":$1}')
    return doc.cast("binary")

"""Expressions that validate and type one JSON sale payload.

A payload is parsed once into a struct of raw texts (numbers keep their JSON
text, strings are unescaped) and once for its list of field names. Every rule
below then works on those texts with built-in expressions, so decoding stays
inside the JVM and needs no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import JSON_NAMES, TRANSACTION_FIELDS

# Longest text a table column accepts.
MAX_TEXT_CHARS = 255

# Epoch milliseconds of 0001-01-01T00:00:00.000 and 9999-12-31T23:59:59.999 UTC.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

INT_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO date-time with seconds, optional fraction and optional offset (Z, +hhmm, +hh:mm).
DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
OFFSET_TEXT = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"

# One object of strings and plain values and nothing else; text in single quotes is not JSON.
# Matched without going back, so that long payloads need no stack.
FLAT_OBJECT = r'''^\s*+\{(?:[^{}\[\]'"]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+\z'''

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in JSON_NAMES])


def raw_fields(payload: Column) -> Column:
    """Parse a payload into a struct of the 12 fields as raw text."""
    return F.from_json(payload, RAW_SCHEMA)


def is_flat_object(payload: Column) -> Column:
    """Whether a payload is one object without nested values, and nothing else.

    The parser stops at the end of an object and ignores what follows, so the
    braces outside string literals are looked at here.
    """
    return payload.rlike(FLAT_OBJECT)


def field_names(payload: Column) -> Column:
    """The payload's top-level names; null unless it is a well-formed object."""
    return F.json_object_keys(payload)


def int_value(text: Column) -> Column:
    """An INT-sized integer from digit text, leading zeros allowed; null when it is not one."""
    wide = F.when(text.rlike(INT_TEXT), text.try_cast("long"))
    return F.when(wide.between(-(2**31), 2**31 - 1), wide.cast("int"))


def finite_number(text: Column) -> Column:
    """A finite double from numeric text; null otherwise."""
    value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def timestamp_value(text: Column) -> Column:
    """A sale date from its JSON text; null when missing or invalid.

    Accepted forms: ``YYYY-MM-DD`` (midnight UTC), ISO date-time with
    seconds, optional fraction and optional offset (converted to UTC; no
    offset means UTC), and epoch milliseconds within years 1 to 9999. Times
    are cut to milliseconds. The session time zone plays no part.
    """
    millis = F.when(text.rlike(INT_TEXT), text.try_cast("long"))
    from_millis = F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
    from_date = F.timestamp_seconds(F.unix_date(text.try_cast("date")).cast("long") * 86400)
    zoned = F.when(text.rlike(OFFSET_TEXT), text).otherwise(F.concat(text, F.lit("Z")))
    from_datetime = F.timestamp_millis(F.unix_millis(zoned.try_cast("timestamp")))
    return (
        F.when(text.rlike(INT_TEXT), from_millis)
        .when(text.rlike(DATE_TEXT), from_date)
        .when(text.rlike(DATETIME_TEXT), from_datetime)
    )


def parsed_values(raw: Column) -> list[Column]:
    """What the rules read from :func:`raw_fields`: numbers and date under their JSON names, and ``longest``.

    Numbers and the date are null when missing or invalid; ``longest`` is the length of the longest text.
    """
    parse = {T.IntegerType: int_value, T.DoubleType: finite_number, T.TimestampType: timestamp_value}
    values = [parse[type(dtype)](raw[name]).alias(name) for name, _, dtype in TRANSACTION_FIELDS if type(dtype) in parse]
    texts = [F.length(raw[name]) for name, _, dtype in TRANSACTION_FIELDS if isinstance(dtype, T.StringType)]
    return [*values, F.greatest(*texts).alias("longest")]


def rejection_reason(payload: Column, raw: Column, flat: Column, names: Column, values: Column) -> Column:
    """The first fault of a payload, or null when it is accepted.

    ``raw`` is :func:`raw_fields`, ``flat`` :func:`is_flat_object` and ``names`` :func:`field_names` of
    the same payload; ``values`` is a struct of its :func:`parsed_values`.
    """
    unknown = F.array_except(names, F.array(*[F.lit(n) for n in JSON_NAMES]))

    def bad(name: str) -> Column:
        return raw[name].isNotNull() & values[name].isNull()

    return F.coalesce(
        F.when(payload.isNull() | (payload == ""), F.lit("empty payload")),
        F.when(names.isNull() | ~flat, F.lit("malformed JSON or not an object")),
        F.concat(F.lit("unknown field "), F.get(unknown, F.lit(0))),
        F.when(raw["transactionId"].isNull(), F.lit("missing transactionId")),
        F.when(raw["productCategory"].isNull(), F.lit("missing productCategory")),
        F.when(values["longest"] > MAX_TEXT_CHARS, F.lit("text over 255 characters")),
        F.when(bad("productId"), F.lit("productId is not an integer")),
        F.when(bad("productQuantity"), F.lit("productQuantity is not an integer")),
        F.when(bad("productPrice"), F.lit("productPrice is not a finite number")),
        F.when(bad("totalAmount"), F.lit("totalAmount is not a finite number")),
        F.when(raw["transactionDate"].isNull(), F.lit("missing transactionDate")),
        F.when(values["transactionDate"].isNull(), F.lit("invalid transactionDate")),
    )


def typed_columns(raw: Column, values: Column) -> list[Column]:
    """The 12 typed transaction columns of an accepted payload.

    Missing or null numbers become 0, other missing or null fields null; text
    is kept as sent. ``values`` is a struct of the payload's :func:`parsed_values`.
    """
    out = []
    for json_name, column, dtype in TRANSACTION_FIELDS:
        if isinstance(dtype, (T.IntegerType, T.DoubleType)):
            value = F.coalesce(values[json_name], F.lit(0))
        elif isinstance(dtype, T.TimestampType):
            value = values[json_name]
        else:
            value = raw[json_name]
        out.append(value.cast(dtype).alias(column))
    return out

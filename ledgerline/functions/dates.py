"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _floor_div(value: Column, divisor: int, to: str = "int") -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    guess = F.floor(value / F.lit(float(divisor))).cast("long")
    exact = (
        F.when(guess * divisor > value, guess - 1)
        .when((guess + 1) * divisor <= value, guess + 1)
        .otherwise(guess)
    )
    return exact.cast(to)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from one timestamp to another, rounded down."""
    return _floor_div(F.unix_micros(later) - F.unix_micros(earlier), 1_000_000)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


def utc_second_text(millis: Column) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-ddTHH:mm:ss``.

    Milliseconds are dropped toward the earlier second, also before 1970.
    """
    secs = _floor_div(millis, 1000, "long")
    day = F.date_from_unix_date(_floor_div(secs, 86400))
    second_of_day = F.pmod(secs, F.lit(86400))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((F.pmod(second_of_day, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(second_of_day, F.lit(60)).cast("string"), 2, "0"),
    )

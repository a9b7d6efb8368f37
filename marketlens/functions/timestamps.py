"""Timestamp parsing and zone-free time arithmetic.

All times are wall-clock values without zone (``TIMESTAMP_NTZ``). Nothing
here depends on the session time zone: month text and day names are built
from calendar fields, never from ``date_format``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The accepted layouts: a full 'YYYY-MM-DD HH:MM:SS' or a bare 'YYYY-MM-DD'.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# English weekday names, Monday first (weekday 0), and month abbreviations.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(text: Column) -> Column:
    """Text to ``TIMESTAMP_NTZ``; any other layout or an impossible date gives null."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` as a long."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (23:00 to 01:00 is 0, the reverse -1)."""
    us = micros_between(start, end)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def fractional_hours(start: Column, end: Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def fractional_days(start: Column, end: Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def month_text(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp; null stays null."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def day_name(weekday: Column) -> Column:
    """English name of a Monday-0 weekday number; null stays null."""
    # Guarded: element_at with a null index is not reliably null.
    return F.when(weekday.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), weekday + 1))


def month_name(month: Column) -> Column:
    """Three-letter English name of a month number 1-12; null stays null."""
    return F.when(month.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month))

"""Calendar expressions that never raise and never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# English month names, January first; matched without regard to letter case.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
# English weekday names, Monday first.
WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                 "sunday")


def parse_day(text: Column, pattern: str = "yyyy-M-d") -> Column:
    """The day named by ``text`` in ``pattern``, or null when no such day exists.

    Spark's parser is strict about calendar days (``2023-02-30`` gives null) but
    accepts year 0000, so callers check the shape -- and exclude that year --
    with a regular expression first.
    """
    return F.try_to_date(text, pattern)


def month_number(name: Column) -> Column:
    """1-12 for a full English month name in any letter case, else null."""
    pos = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone is."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def month_label(day: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column) -> Column:
    """``yyyyQn`` of a date, n = 1 to 4."""
    return F.concat(F.date_format(day, "yyyy"), F.lit("Q"), F.quarter(day).cast("string"))


def weekday_name(day: Column) -> Column:
    """Capitalised English weekday of a date (``Monday`` ... ``Sunday``)."""
    idx = (F.dayofweek(day) + 5) % 7  # dayofweek: 1 = Sunday; map Monday to 0
    names = F.array(*[F.lit(n.capitalize()) for n in WEEKDAY_NAMES])
    return F.element_at(names, (idx + 1).cast("int"))

"""Printed issue dates and ISO range bounds.

A regular expression checks each text's exact shape (names in any letter case,
runs of white space, digit counts) and pulls out its parts; the parts are then
rewritten as ``yyyy-M-d`` and handed to Spark's strict date parser, which
decides whether the day exists.  Names are matched here, not by the parser, so
the result does not depend on locale, and dates carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES, month_number, parse_day

_WD = "(?i:(" + "|".join(WEEKDAY_NAMES) + "))"
_MN = "(?i:(" + "|".join(MONTH_NAMES) + "))"
_SP = r"(?U:\s+)"

# Issue date styles, keyed by the exact publisher name as stored.
#   month_d_yyyy   e.g. "Wednesday, October 2, 2002"
#   dd_mm_yy       e.g. "Friday, 11.10.13"
#   d_month_yyyy   e.g. "Thursday, 18 August 1977"
ISSUE_STYLES = {
    "month_d_yyyy": rf"\A{_WD},{_SP}{_MN}{_SP}([0-9]{{1,2}}),{_SP}([0-9]{{4}})\z",
    "dd_mm_yy": rf"\A{_WD},{_SP}([0-9]{{1,2}})\.([0-9]{{1,2}})\.([0-9]{{2}})\z",
    "d_month_yyyy": rf"\A{_WD},{_SP}([0-9]{{1,2}}){_SP}{_MN}{_SP}([0-9]{{4}})\z",
}
DEFAULT_PUBLISHER_STYLES = {
    "Volga Evening Post": "month_d_yyyy",
    "Harbour Chronicle": "dd_mm_yy",
    "Daily Meridian": "d_month_yyyy",
}
# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 69

UNKNOWN_PUBLISHER = "unknown_publisher"
NO_DATE = "no_date"
NO_SUCH_DAY = "no_such_day"
BAD_FORMAT = "bad_format"


# Separator of the rewritten parts; white space, digits and names never hold it.
_SEP = "\u0001"
# Per style, the groups that hold (weekday, year, month, day) in its pattern.
_GROUPS = {"month_d_yyyy": (1, 4, 2, 3), "dd_mm_yy": (1, 4, 3, 2), "d_month_yyyy": (1, 4, 3, 2)}


def _style_parts(raw: Column, style: str) -> Column:
    """One regular-expression pass: ``weekday SEP year SEP month SEP day`` when the
    text fits the style, else the text unchanged (so a fit shows as a change)."""
    wd, y, m, d = _GROUPS[style]
    return F.regexp_replace(raw, ISSUE_STYLES[style], _SEP.join(f"${g}" for g in (wd, y, m, d)))


def with_issue_date(df: DataFrame, publisher: str = "publisher", raw: str = "raw_date",
                    publisher_styles: dict[str, str] | None = None) -> DataFrame:
    """Add ``issued_at``, ``reason`` and ``written_weekday`` for printed issue dates.

    ``issued_at`` is the day at midnight as ``timestamp_ntz`` or null; ``reason``
    says why it is null (``unknown_publisher``, ``no_date``, ``no_such_day``,
    ``bad_format``).  The printed weekday is kept but never checked here.  Only
    the publisher's own style is tried for a row, in one regular-expression pass
    that rewrites a fitting date into its parts; the parsed day is computed once,
    in its own projection, and reused by the later columns.
    """
    styles = publisher_styles or DEFAULT_PUBLISHER_STYLES
    pub, text = F.col(publisher), F.col(raw)
    rewritten = None
    for name, style in styles.items():
        is_pub = pub == F.lit(name)
        parts = _style_parts(text, style)
        rewritten = F.when(is_pub, parts) if rewritten is None else rewritten.when(is_pub, parts)
    known = F.coalesce(pub.isin(*styles.keys()), F.lit(False))
    staged = df.withColumns({"__known": known, "__parts": rewritten})
    parts = F.col("__parts")
    fits = F.coalesce((parts != text) & parts.contains(_SEP), F.lit(False))
    pieces = F.split(parts, _SEP, -1)
    year, month, day = (F.element_at(pieces, 2), F.element_at(pieces, 3),
                        F.element_at(pieces, 4))
    two_digit = F.length(year) == 2
    full_year = F.when(two_digit, F.concat(
        F.when(year >= F.lit(f"{TWO_DIGIT_YEAR_PIVOT:02d}"), F.lit("19")).otherwise(F.lit("20")),
        year)).otherwise(year)
    month_num = F.coalesce(month_number(month).cast("string"), month)
    day_text = F.when(full_year != "0000", F.concat_ws("-", full_year, month_num, day))
    staged = staged.withColumns({
        "__fits": fits,
        "__weekday": F.when(fits, F.element_at(pieces, 1)),
        "__day": F.when(fits, parse_day(day_text)),
    }).drop("__parts")
    reason = (F.when(~F.col("__known"), F.lit(UNKNOWN_PUBLISHER))
              .when(text.isNull(), F.lit(NO_DATE))
              .when(~F.col("__fits"), F.lit(BAD_FORMAT))
              .when(F.col("__day").isNull(), F.lit(NO_SUCH_DAY)))
    return (staged.withColumn("reason", reason)
            .withColumn("issued_at", F.when(F.col("reason").isNull(),
                                            F.col("__day").cast("timestamp_ntz")))
            .withColumn("written_weekday", F.when(F.col("reason").isNull(), F.col("__weekday")))
            .drop("__known", "__fits", "__weekday", "__day"))


# A range bound: four ASCII digits other than 0000, then one- or two-digit month
# and day, nothing else.
ISO_BOUND = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def iso_bound(text: Column) -> Column:
    """The date named by a range bound, or null if the text is not a real day."""
    return F.when(text.rlike(ISO_BOUND), parse_day(text))

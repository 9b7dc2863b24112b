"""Strict two-field CSV lines, parsed with regular expressions in the JVM.

Dialect: comma separator; a field is either wrapped in double quotes (commas are
literal inside, a doubled quote stands for one quote) or holds no quote and no
comma.  Fields are otherwise kept exactly as written: no trimming, no case change,
and an empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
BARE = r'[^",]*+'
FIELD = rf"(?:{QUOTED}|{BARE})"
WELL_FORMED = rf"\A{FIELD}(?:,{FIELD})*+\z"
TWO_FIELDS = rf"\A({QUOTED}|{BARE}),({QUOTED}|{BARE})\z"

BAD_QUOTES = "bad_quotes"


def unquote(field: Column) -> Column:
    """Drop the wrapping quotes of a quoted field and undouble its inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields outside quotes (for well-formed text)."""
    return F.size(F.split(F.regexp_replace(text, QUOTED, ""), ",", -1))


def with_visit_record(df: DataFrame, text: str = "text") -> DataFrame:
    """Classify non-empty visit lines: add ``reason``, ``user_id`` and ``source``.

    ``reason`` is null for a valid two-field line, ``bad_quotes`` for broken
    quoting, else ``fields_N``.  A line without any quote -- nearly every line --
    is split on commas directly; only lines holding a quote go through the
    regular expressions.  Each expression runs once per line: the raw fields are
    extracted in one projection and unquoted in the next.
    """
    line = F.col(text)
    quoted = F.col("__quoted")
    plain = F.split(line, ",", -1)
    staged = df.withColumn("__quoted", F.instr(line, '"') > 0).withColumns({
        "__well_formed": F.when(quoted, line.rlike(WELL_FORMED)).otherwise(F.lit(True)),
        "__fields": F.when(quoted, field_count(line)).otherwise(F.size(plain)),
        "__f1": F.when(quoted, F.regexp_extract(line, TWO_FIELDS, 1))
                 .otherwise(F.element_at(plain, 1)),
        "__f2": F.when(quoted, F.regexp_extract(line, TWO_FIELDS, 2))
                 .otherwise(F.element_at(plain, -1)),
    })
    n = F.col("__fields")
    reason = (F.when(~F.col("__well_formed"), F.lit(BAD_QUOTES))
              .when(n != 2, F.concat(F.lit("fields_"), n.cast("string"))))
    valid = F.col("reason").isNull()
    return (staged.withColumn("reason", reason)
            .withColumn("user_id", F.when(valid, unquote(F.col("__f1"))))
            .withColumn("source", F.when(valid, unquote(F.col("__f2"))))
            .drop("__quoted", "__well_formed", "__fields", "__f1", "__f2"))

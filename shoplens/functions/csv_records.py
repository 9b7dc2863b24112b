"""Whole CSV files held in a text column: records, fields and values.

A field that starts with a double quote ends at the next single one; commas and
line breaks in between are text and a doubled quote stands for one.  Elsewhere a
line feed, a carriage return or both end a record.  All loops are possessive, so
the time taken grows with the text and long fields need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSIDE = r'[^"]*+(?:""[^"]*+)*+'
# A quoted field may lack its end only where the file ends.
FIELD = rf'(?:"{INSIDE}(?:"[^,\r\n]*+|\z)|[^,\r\n]*+)'
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r\n|\r|\n|\z)"
OPEN_QUOTE = rf'\A(?:(?:"{INSIDE}"[^,]*+|[^",][^,]*+|),)*+"{INSIDE}\z'
FIELD_BEFORE_COMMA = rf'("{INSIDE}"[^,]*+|[^,]*+),'

# Texts that stand for a missing value, quoted or not.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null")


def csv_records(content: Column) -> Column:
    """The records of a file as an array of texts, without those that are empty or hold only spaces."""
    text = F.when(content.startswith("﻿"), F.substring(content, F.lit(2), F.length(content))).otherwise(content)
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(1)), lambda r: F.btrim(r, F.lit(" ")) != "")


def has_open_quote(record: Column) -> Column:
    """Whether the last field of a record lacks its closing quote."""
    return record.rlike(OPEN_QUOTE)


def csv_values(record: Column) -> Column:
    """The fields of a record without their quotes; what follows a closing quote stays."""
    def value(field: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(field, rf'\A"({INSIDE})"', 1), '""', '"')
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_replace(field, rf'\A"{INSIDE}"', ""))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_BEFORE_COMMA), F.lit(1)), value)


def present(value: Column) -> Column:
    """``value``, or null where it is one of the MISSING texts."""
    return F.when(~value.isin(*MISSING), value)

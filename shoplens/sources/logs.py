"""Log lines as delivered by collectors: headers, re-sent copies and carriage returns.

A log table holds one row per delivered line: ``file_name``, 1-based ``line_no``,
``logged_at`` (arrival time) and the raw ``line``.  Collectors re-send chunks, so
one line (one ``(file_name, line_no)``) can occur several times; the copies are
identical in every column.  Log position -- ``file_name`` in binary order, then
``line_no`` -- is the order the jobs use, never arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_name", "line_no")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``.

    Copies of a line are identical in every column, so in batch a plain
    ``distinct`` over the carried columns removes them: it plans as a hash
    aggregation with a map-side partial step (a line re-sent many times
    collapses before the shuffle), where ``dropDuplicates`` on the key would
    need a sort-based aggregation to carry the string columns.  A stream keeps
    only the key in its de-duplication state.
    """
    if lines.isStreaming:
        return lines.dropDuplicates(list(LINE_KEY))
    return lines.distinct()


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return (lines may end in ``\\r\\n``)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)) \
        .otherwise(line)


def body_lines(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct lines below each file's header, with ``text`` = line minus one trailing CR.

    Line 1 of every file is a header and is dropped whatever it holds; the filter
    is applied before the de-duplication so it is pushed into the Parquet scan.
    """
    body = raw.where(F.col("line_no") > 1)
    if dedupe:
        body = distinct_lines(body)
    return body.withColumn("text", strip_one_cr(F.col("line")))


def log_position(file_name: Column | str = "file_name",
                 line_no: Column | str = "line_no") -> Column:
    """A sortable struct giving a line's position in the log (file, then line)."""
    return F.struct(F.col(file_name) if isinstance(file_name, str) else file_name,
                    F.col(line_no) if isinstance(line_no, str) else line_no)

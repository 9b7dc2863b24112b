"""Builders for small raw tables written to a temporary folder."""

from __future__ import annotations

import datetime as dt
import os

from shoplens.sources.tables import SCHEMAS

BASE = dt.datetime(2023, 9, 1, 0, 0, 0)


def log_rows(file_name: str, lines: list[str], start: dt.datetime = BASE) -> list[tuple]:
    """Rows of a log table: one per line, line 1 first, a minute apart."""
    return [(file_name, i + 1, start + dt.timedelta(minutes=i), line)
            for i, line in enumerate(lines)]


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each ``name=rows`` as ``<folder>/<name>.parquet`` with the table's schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder

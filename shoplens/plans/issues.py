"""Newspaper issue dates: normalisation, quarantine and checks.

Each publisher prints issue dates in its own style; ``normalize_issues`` turns
them into midnight timestamps with one pass of column expressions (no shuffle,
no UDF).  Unreadable rows keep a null ``issued_at`` and a reason, so the same
pass feeds both the normalised table and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import weekday_name
from shoplens.functions.dates import with_issue_date
from shoplens.operators.filtering import keep_rows
from shoplens.sources.tables import read_table


def normalize_issues(issues: DataFrame,
                     publisher_styles: dict[str, str] | None = None) -> DataFrame:
    """issue_id, publisher, raw_date, issued_at, plus ``reason`` and ``written_weekday``."""
    return with_issue_date(issues.select("issue_id", "publisher", "raw_date"),
                           publisher_styles=publisher_styles)


def load_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_issues(read_table(spark, tables_dir, "newspaper_issues"))


def normalize_issue_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per issue with ``issued_at`` = its day at midnight, or null."""
    return load_normalized(spark, tables_dir).select(
        "issue_id", "publisher", "raw_date", "issued_at")


def issue_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues whose date cannot be normalised, with the first reason that applies."""
    return keep_rows(load_normalized(spark, tables_dir), F.col("issued_at").isNull(),
                     ["issue_id", "publisher", "raw_date", "reason"])


def issue_weekday_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised issues whose printed weekday is not the weekday of the date."""
    dated = keep_rows(load_normalized(spark, tables_dir), F.col("issued_at").isNotNull(),
                      ["issue_id", "written_weekday", "issued_at"])
    actual = weekday_name(F.to_date(F.col("issued_at")))
    return (dated.select("issue_id", "written_weekday", actual.alias("actual_weekday"))
            .where(F.lower("written_weekday") != F.lower("actual_weekday")))


def issues_per_publisher_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised issues per publisher and year of issue."""
    dated = keep_rows(load_normalized(spark, tables_dir), F.col("issued_at").isNotNull(),
                      ["publisher", "issued_at"])
    return (dated.groupBy("publisher", F.year("issued_at").alias("issue_year"))
            .agg(F.count(F.lit(1)).alias("issues")))

"""Line counts over text files, counted the way ``wc -l`` counts: line feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import read_text_files
from shoplens.sources.tables import read_table


def line_feeds(content: Column) -> Column:
    """Number of U+000A characters: an unterminated last line and lone CRs do not count."""
    return (F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))).cast("bigint")


def count_lines_per_file(files: DataFrame) -> DataFrame:
    return files.select("file_name", line_feeds(F.col("content")).alias("lines"))


def line_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line feeds per text file."""
    return count_lines_per_file(read_table(spark, tables_dir, "text_files"))


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: line feeds over all text files (copies of a file count separately)."""
    per_file = line_count_per_file(spark, tables_dir)
    return per_file.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))


def line_count_of_files(spark: SparkSession, path: str) -> DataFrame:
    """One row: line feeds over all text files below ``path`` (files read directly)."""
    return read_text_files(spark, path).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))

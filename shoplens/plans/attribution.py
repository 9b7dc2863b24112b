"""Which traffic source led to a purchase: the buyer's latest visit before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.asof import SPLIT_ROWS, with_latest_before
from shoplens.plans.logs import load_purchases, load_visits
from shoplens.session import written


def attribute(purchases: DataFrame, visits: DataFrame, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Each purchase with the ``source`` and time (``visited_at``) of the latest visit before it.

    A visit at the very time of the purchase counts; of several at one time the last
    in the log does.  Both are null without such a visit.  Time decides, so a line
    that arrived late counts at its own time, and a visit may serve several purchases.
    """
    latest = with_latest_before(purchases, visits, "user_id", "logged_at", ["file_name", "line_no"], ["source"], split_rows)
    return latest.select("file_name", "line_no", "user_id", "category", F.col("latest.source").alias("source"),
                         F.col("latest.logged_at").alias("visited_at"))


def last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with a category, credited to the source of the buyer's latest visit.

    Visits are parsed once and written, as they are read for the users with the most of them, too.
    """
    purchases = load_purchases(spark, tables_dir).where(F.col("category") != "")
    return attribute(purchases, written(load_visits(spark, tables_dir, dedupe=False), "visits"))

"""Requested date ranges: validation, expansion into days, coverage and merged runs.

A request has days only if both bounds are real ISO days (``yyyy-M-d`` with one-
or two-digit month and day, year not 0000) and start <= end; then it covers every
day from start to end inclusive.  Expansion is a map-side ``explode`` of
``sequence(start, end)`` -- no shuffle; reports that only need months expand per
month instead of per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_label
from shoplens.functions.dates import iso_bound
from shoplens.operators.filtering import keep_rows
from shoplens.plans.issues import load_normalized
from shoplens.session import written
from shoplens.sources.tables import read_table


def with_bounds(requests: DataFrame) -> DataFrame:
    """Add ``start``/``end`` dates (null when invalid) and ``has_days``."""
    return (requests.withColumn("start", iso_bound(F.col("start_date")))
            .withColumn("end", iso_bound(F.col("end_date")))
            .withColumn("has_days", F.coalesce(F.col("start") <= F.col("end"), F.lit(False))))


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_bounds(read_table(spark, tables_dir, "period_requests"))


def valid_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, start, end for requests that have days."""
    return keep_rows(load_requests(spark, tables_dir), F.col("has_days"),
                     ["request_id", "start", "end"])


def expand_days(ranges: DataFrame) -> DataFrame:
    """One row per (request_id, day) of valid ranges."""
    return ranges.select("request_id", F.explode(F.sequence("start", "end")).alias("day"))


def expand_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per requested day: request_id, day."""
    return expand_days(valid_ranges(spark, tables_dir))


def requests_without_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that gave no day, with the first reason for it.

    Reasons: ``missing_start``, ``missing_end`` (null bound), ``bad_start``,
    ``bad_end`` (not a real ``yyyy-M-d`` day) or ``reversed`` (start after end).
    """
    reason = (F.when(F.col("start_date").isNull(), F.lit("missing_start"))
              .when(F.col("end_date").isNull(), F.lit("missing_end"))
              .when(F.col("start").isNull(), F.lit("bad_start"))
              .when(F.col("end").isNull(), F.lit("bad_end"))
              .otherwise(F.lit("reversed")))
    return (keep_rows(load_requests(spark, tables_dir), ~F.col("has_days"),
                      ["request_id", "start_date", "end_date", "start", "end"])
            .select("request_id", "start_date", "end_date", reason.alias("reason")))


def date_range_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with its days as zero-padded ISO strings; empty for no days."""
    days = F.transform(F.sequence("start", "end"), lambda d: F.date_format(d, "yyyy-MM-dd"))
    return load_requests(spark, tables_dir).select(
        "request_id", "start_date", "end_date",
        F.when(F.col("has_days"), days).otherwise(F.array().cast("array<string>")).alias("dates"))


SWEEP_BLOCK_DAYS = 1024


def coverage_sweep(ranges: DataFrame, block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """Per boundary day: ``active`` (requests covering it), ``prev_active``,
    ``starts`` and ``next_day`` (the next boundary day).

    Each range adds +1 on its start and -1 on the day after its end; the deltas
    are summed per day first (a distributed aggregation, at most two rows per
    calendar day however many requests there are).  The running count is then
    taken per block of ``block_days`` days, plus a carry: the sum of all earlier
    blocks, from a table with one row per block.  Windows therefore hold one
    block at a time, and only the per-block table is ordered as a whole.
    ``active`` holds from ``day`` up to the day before ``next_day``.
    """
    events = ranges.select(F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("starts")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta"),
                 F.lit(0).alias("starts")))))
    per_day = (events.groupBy("day").agg(F.sum("delta").alias("delta"),
                                         F.sum("starts").alias("starts"))
               .withColumn("block", F.floor(F.unix_date("day") / F.lit(block_days))))
    blocks = per_day.groupBy("block").agg(F.sum("delta").alias("block_delta"),
                                          F.min("day").alias("block_first"))
    ordered_blocks = Window.orderBy("block")
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_delta").over(
            ordered_blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carry"),
        F.lead("block_first").over(ordered_blocks).alias("next_block_first"))
    in_block = Window.partitionBy("block").orderBy("day")
    return (per_day.join(blocks, "block", "inner")
            .withColumn("active", F.col("carry") + F.sum("delta").over(
                in_block.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("prev_active", F.coalesce(F.lag("active").over(in_block),
                                                  F.col("carry")))
            .withColumn("next_day", F.coalesce(F.lead("day").over(in_block),
                                               F.col("next_block_first")))
            .select("block", "day", "starts", "active", "prev_active", "next_day"))


def daily_request_coverage(spark: SparkSession, tables_dir: str,
                           block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """Per covered day the number of requests covering it.

    From the sweep: each boundary day's count holds until the next boundary, so
    the covered days are filled in between consecutive boundaries.  The work
    grows with the number of requests and the calendar span, not with the total
    number of requested days.
    """
    sweep = coverage_sweep(valid_ranges(spark, tables_dir), block_days).where(
        F.col("active") > 0)
    days = F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))
    return sweep.select(F.explode(days).alias("day"),
                        F.col("active").cast("bigint").alias("requests"))


def requested_days_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested days and distinct requests per calendar month.

    Each range is cut per calendar month it touches (at most 12 per year of
    range) and the overlap length is counted, instead of exploding every day.
    """
    ranges = valid_ranges(spark, tables_dir)
    months = ranges.select(
        "request_id", "start", "end",
        F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"),
                             F.expr("interval 1 month"))).alias("m"))
    overlap = F.datediff(F.least(F.col("end"), F.last_day("m")),
                         F.greatest(F.col("start"), F.col("m"))) + 1
    return (months.groupBy(month_label(F.col("m")).alias("month"))
            .agg(F.sum(overlap).cast("bigint").alias("days"),
                 F.count(F.lit(1)).alias("requests")))


def merge_overlapping_periods(spark: SparkSession, tables_dir: str,
                              block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """Maximal runs of consecutive covered days, with the requests inside each run.

    From the sweep (``coverage_sweep``): a run starts where the running count
    rises from 0 and ends the day before it returns to 0, so ranges that overlap
    or touch share a run; the requests of a run are the starts inside it.  Run
    numbers are a running count of run starts, taken per block plus a carry, as
    in the sweep.
    """
    swept = coverage_sweep(valid_ranges(spark, tables_dir), block_days).withColumn(
        "run_begins", ((F.col("prev_active") == 0) & (F.col("active") > 0)).cast("int"))
    begun = swept.groupBy("block").agg(F.sum("run_begins").alias("block_begins"))
    begun = begun.select("block", F.coalesce(F.sum("block_begins").over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("runs_before"))
    in_block = Window.partitionBy("block").orderBy("day")
    runs = (swept.join(begun, "block", "inner")
            .withColumn("run_id", F.col("runs_before") + F.sum("run_begins").over(
                in_block.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("run_id")
            .agg(F.min(F.when(F.col("active") > 0, F.col("day"))).alias("run_start"),
                 F.date_sub(F.max(F.when(F.col("active") == 0, F.col("day"))), 1)
                 .alias("run_end"),
                 F.sum("starts").cast("bigint").alias("requests"))
            .where(F.col("run_start").isNotNull())
            .select("run_start", "run_end", "requests"))


def totals_by_day(days: DataFrame, block_days: int = SWEEP_BLOCK_DAYS) -> DataFrame:
    """``day``, ``events`` and ``event_days``: how many of ``days`` lie on or before each day, and how many different ones.

    There is a row for every calendar day from the first to the last.  Running sums are
    taken per block of days, as in ``coverage_sweep``.
    """
    per_day = (days.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("block", F.floor(F.unix_date("day") / F.lit(block_days))))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    blocks = (per_day.groupBy("block").agg(F.sum("n").alias("n"), F.count("n").alias("d"), F.min("day").alias("first"))
              .select("block", carry("n").alias("events_before"), carry("d").alias("days_before"),
                      F.lead("first").over(Window.orderBy("block")).alias("next_block_first")))
    in_block = Window.partitionBy("block").orderBy("day")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("day").over(in_block), "next_block_first", F.date_add("day", 1))
    return (per_day.join(blocks, "block")
            .select("day", (F.col("events_before") + F.sum("n").over(so_far)).alias("events"),
                    (F.col("days_before") + F.count("n").over(so_far)).alias("event_days"), until.alias("until"))
            .select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "events", "event_days"))


def archive_coverage_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested period its days, the newspaper issues dated in it, and the days that have any.

    Each request takes two rows of the running totals, at its end and before its start,
    so neither its days nor its issues are listed.
    """
    dated = keep_rows(load_normalized(spark, tables_dir), F.col("issued_at").isNotNull(), ["issued_at"])
    totals = written(totals_by_day(dated.select(F.to_date("issued_at").alias("day"))), "issue-totals")
    last = totals.agg(F.max("day")).scalar()
    ranges = valid_ranges(spark, tables_dir).withColumns({
        "upto": F.least("end", last), "below": F.least(F.date_sub("start", 1), last)})
    side = lambda day: totals.select(F.col("day").alias(day), F.struct("events", "event_days").alias(f"at_{day}"))
    within = lambda c: (F.coalesce(F.col("at_upto")[c], F.lit(0)) - F.coalesce(F.col("at_below")[c], F.lit(0))).cast("long")
    return (ranges.join(side("upto"), "upto", "left").join(side("below"), "below", "left")
            .select("request_id", (F.datediff("end", "start") + 1).cast("long").alias("days"),
                    within("events").alias("issues"), within("event_days").alias("issue_days")))

"""Purchase and visit logs: parsing, quarantine, the purchase lookup and the funnel.

The purchase log is JSON lines (``{"user_id": ..., "category": ...}``), the visit
log two-field CSV (``user_id,source``).  Both arrive as raw delivered lines (see
``shoplens.sources.logs``).  The funnel is every valid visit by a user whose last
logged purchase category -- last by log position, not by arrival -- is neither
null nor empty, tagged with that category.

Shuffles: one de-duplication per log (partial aggregation, so re-sent copies
collapse map-side), one aggregation for the lookup, and one join.  The lookup has
one row per buyer and grows with the data, so it is not broadcast by hint; AQE
turns the join into a broadcast at run time when the measured lookup is small.
Otherwise it can split the partitions of hot visitors, because the lookup is
written and read back and copies are removed before the join.  Reports over the
funnel count the visits of each user before the join, so no user has many rows in it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_label, utc_date
from shoplens.functions.csv_fields import with_visit_record
from shoplens.functions.json_lines import is_blank, with_purchase_record
from shoplens.operators.asof import SPLIT_ROWS
from shoplens.operators.filtering import keep_rows
from shoplens.operators.latest import latest_by_key
from shoplens.operators.ordering import prefix_max_before, top_k
from shoplens.operators.runs import value_runs
from shoplens.session import scratch_path, written
from shoplens.sources.logs import body_lines, distinct_lines, log_position, strip_one_cr
from shoplens.sources.sinks import read_csv_records, write_csv
from shoplens.sources.tables import read_table

PURCHASE_COLUMNS = ["file_name", "line_no", "logged_at", "user_id", "category"]
VISIT_COLUMNS = ["file_name", "line_no", "logged_at", "user_id", "source"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


# ------------------------------------------------------------------- parsing

def arrival(raw: DataFrame) -> list[str]:
    """The column that says when lines were delivered, where they have one."""
    return [c for c in ("delivered_at",) if c in raw.columns]


def classify_purchase_lines(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every non-blank purchase line below the header, with ``reason``.

    ``reason`` is null for a valid line; valid lines also carry the decoded
    ``user_id`` and ``category``.  ``dedupe`` keeps one row per line.
    """
    lines = body_lines(raw, dedupe=False).where(~is_blank(F.col("text")))
    out = with_purchase_record(lines, "text").select(
        *arrival(raw), "file_name", "line_no", "logged_at", "line", "reason", "user_id", "category")
    return distinct_lines(out) if dedupe else out


def classify_visit_lines(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every non-empty visit line below the header, with ``reason``."""
    lines = body_lines(raw, dedupe=False).where(F.col("text") != "")
    out = with_visit_record(lines, "text").select(
        *arrival(raw), "file_name", "line_no", "logged_at", "line", "reason", "user_id", "source")
    return distinct_lines(out) if dedupe else out


def _kept(classified: DataFrame, keep, columns: list[str], dedupe: bool) -> DataFrame:
    """Rows passing ``keep`` with ``columns``; one row per line when ``dedupe``.

    Parsing happens before the de-duplication: re-sent copies are identical, so
    they parse identically, and the shuffle that removes them then carries only
    the parsed columns the caller needs instead of whole raw lines.
    """
    key = ["file_name", "line_no"]
    carried = key + [c for c in columns if c not in key] if dedupe else columns
    rows = keep_rows(classified, keep, carried)
    return distinct_lines(rows).select(*columns) if dedupe else rows


def purchases_from(raw: DataFrame, dedupe: bool = True,
                   columns: list[str] | None = None) -> DataFrame:
    """Valid purchase records: file_name, line_no, logged_at, user_id, category.

    ``columns`` narrows the output (and so the scan and the shuffle) to what the
    caller needs.
    """
    return _kept(classify_purchase_lines(raw, dedupe=False), F.col("reason").isNull(),
                 columns or PURCHASE_COLUMNS, dedupe)


def visits_from(raw: DataFrame, dedupe: bool = True,
                columns: list[str] | None = None) -> DataFrame:
    """Valid visit records: file_name, line_no, logged_at, user_id, source.

    ``columns`` narrows the output (and so the scan and the shuffle) to what the
    caller needs.
    """
    return _kept(classify_visit_lines(raw, dedupe=False), F.col("reason").isNull(),
                 columns or VISIT_COLUMNS, dedupe)


def rejects_from(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Refused lines with their reason, one row per line."""
    return _kept(classified, F.col("reason").isNotNull(), REJECT_COLUMNS, dedupe)


def load_purchases(spark: SparkSession, tables_dir: str, dedupe: bool = True,
                   columns: list[str] | None = None) -> DataFrame:
    return purchases_from(read_table(spark, tables_dir, "purchase_log"), dedupe, columns)


def load_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup straight from the raw log.

    Re-sent copies are identical, and both the winning line and the first line
    are chosen by position, so copies cannot change the lookup: the log is read
    without a separate de-duplication shuffle.
    """
    return lookup_from(load_purchases(spark, tables_dir, dedupe=False,
                                      columns=["file_name", "line_no", "user_id", "category"]))


def load_visits(spark: SparkSession, tables_dir: str, dedupe: bool = True,
                columns: list[str] | None = None) -> DataFrame:
    """Valid visits; ``dedupe=False`` for consumers that only look at distinct values."""
    return visits_from(read_table(spark, tables_dir, "visit_log"), dedupe, columns)


def parse_purchase_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase records from the raw purchase log (valid JSON lines only)."""
    return load_purchases(spark, tables_dir)


def parse_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visit records from the raw visit log (exactly two CSV fields only)."""
    return load_visits(spark, tables_dir)


def purchase_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed purchase lines with the first reason each was refused."""
    raw = read_table(spark, tables_dir, "purchase_log")
    return rejects_from(classify_purchase_lines(raw, dedupe=False))


def visit_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit lines that are not exactly two well-quoted CSV fields, with the reason."""
    raw = read_table(spark, tables_dir, "visit_log")
    return rejects_from(classify_visit_lines(raw, dedupe=False))


# -------------------------------------------------------------------- lookup

def lookup_from(purchases: DataFrame) -> DataFrame:
    """Per user the category of the last valid line by log position (null kept).

    Columns: user_id, category, last_file_name, last_line_no, first_position.
    """
    latest = latest_by_key(purchases, "user_id", log_position(), ["category"],
                           first_alias="first_position")
    return latest.select("user_id", "category",
                         F.col("last_position.file_name").alias("last_file_name"),
                         F.col("last_position.line_no").alias("last_line_no"),
                         "first_position")


def purchase_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user lookup of the last logged purchase category."""
    return load_lookup(spark, tables_dir).select("user_id", "category")


def purchase_lookup_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` users by first appearance in the log, with their last category."""
    lookup = load_lookup(spark, tables_dir)
    return top_k(lookup, n, F.col("first_position").asc()).select(
        "position", "user_id", "category")


def lookup_history(purchases: DataFrame, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Which category each user held, from one place in the log up to another, and the lines that confirmed it."""
    runs = value_runs(purchases, "user_id", ["file_name", "line_no"], "category", split_rows)
    place = lambda c, name: [F.col(c)["file_name"].alias(f"{name}_file_name"), F.col(c)["line_no"].alias(f"{name}_line_no")]
    return runs.select("user_id", *place("start", "from"), *place("next", "to"), "category", F.col("rows").alias("lines"))


def purchase_lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history of the purchase lookup; a user's last period is the one it holds."""
    return lookup_history(written(load_purchases(spark, tables_dir, columns=["file_name", "line_no", "user_id", "category"]),
                                  "purchases"))


def buyers(lookup: DataFrame) -> DataFrame:
    """Lookup users whose last category is present: neither null nor empty."""
    return lookup.where(F.col("category") != "").select("user_id", "category")


# -------------------------------------------------------------------- funnel

def funnel_from(visits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Visits of buyers tagged with the buyer's category (visit columns kept)."""
    return visits.join(buyers(lookup), "user_id", "inner")


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid visit by a buyer, tagged with that buyer's last purchase category.

    Re-sent copies are removed before the join and the lookup is written first, so
    that nothing around the join needs a user's rows together: adaptive execution
    can then split the partition of a hot visitor.
    """
    visits = load_visits(spark, tables_dir, columns=["file_name", "line_no", "source", "user_id"])
    lookup = written(load_lookup(spark, tables_dir), "lookup")
    return funnel_from(visits, lookup).select("user_id", "source", "category")


def funnel_csv_file(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the funnel as CSV and return the written records, quotes and line ends included.

    ``root`` defaults to a new folder below the cluster's shared checkpoint folder.
    """
    root = root or scratch_path(spark, f"funnel_csv-{uuid.uuid4().hex}")
    return read_csv_records(spark, write_csv(purchase_funnel(spark, tables_dir), root))


def visits_by(spark: SparkSession, tables_dir: str, *group: str) -> DataFrame:
    """``visits`` of each user by source, or by UTC ``month`` of arrival.

    A hot visitor's lines are counted in each task before they are shuffled, and
    joins with the lookup see one row per user and group.
    """
    visits = load_visits(spark, tables_dir, columns=["user_id", "logged_at" if "month" in group else "source"])
    if "month" in group:
        visits = visits.withColumn("month", month_label(utc_date(F.col("logged_at"))))
    return visits.groupBy("user_id", *group).agg(F.count(F.lit(1)).alias("visits"))


def visits_and_visitors(counted: DataFrame, *group: str) -> DataFrame:
    """All visits and the distinct users per group, from counts with one row per user and group."""
    return counted.groupBy(*group).agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("visitors"))


def funnel_by_source_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel visits and distinct buying visitors per source and category."""
    funnel = funnel_from(visits_by(spark, tables_dir, "source"), load_lookup(spark, tables_dir))
    return visits_and_visitors(funnel, "source", "category")


def funnel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel visits and distinct buying visitors per UTC month of arrival and category."""
    funnel = funnel_from(visits_by(spark, tables_dir, "month"), load_lookup(spark, tables_dir))
    return visits_and_visitors(funnel, "month", "category")


def source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: valid visits, visits the funnel keeps, and their ratio."""
    lookup = buyers(load_lookup(spark, tables_dir)).select("user_id", F.lit(True).alias("is_buyer"))
    bought = F.coalesce(F.sum(F.when(F.col("is_buyer"), F.col("visits"))), F.lit(0))
    return (visits_by(spark, tables_dir, "source").join(lookup, "user_id", "left").groupBy("source")
            .agg(F.sum("visits").alias("visits"), bought.cast("long").alias("buyer_visits"))
            .withColumn("conversion", F.col("buyer_visits") / F.col("visits")))


def visiting_users(visits: DataFrame) -> DataFrame:
    """Distinct user ids with at least one valid visit (partial aggregation per task)."""
    return visits.select("user_id").distinct()


def category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per last purchase category: buyers, and how many of them visited."""
    lookup = buyers(load_lookup(spark, tables_dir))
    visits = load_visits(spark, tables_dir, dedupe=False, columns=["user_id"])
    visited = visiting_users(visits).withColumn("visited", F.lit(1))
    return (lookup.join(visited, "user_id", "left").groupBy("category")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count("visited").alias("visiting_buyers")))


def non_buyer_visits_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and visitors per source from users absent from the purchase lookup."""
    strangers = visits_by(spark, tables_dir, "source").join(
        load_lookup(spark, tables_dir).select("user_id"), "user_id", "left_anti")
    return visits_and_visitors(strangers, "source")


def buyers_without_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup users with no valid visit line."""
    lookup = load_lookup(spark, tables_dir).select("user_id", "category")
    visits = load_visits(spark, tables_dir, dedupe=False, columns=["user_id"])
    return lookup.join(visiting_users(visits), "user_id", "left_anti")


def visits_per_user(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))


def top_visitors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most valid visits, ties by user_id."""
    counts = visits_per_user(load_visits(spark, tables_dir, columns=["user_id"]))
    return top_k(counts, k, F.col("visits").desc(), F.col("user_id").asc()).select(
        "position", "user_id", "visits")


def heavy_hitter_visitors(spark: SparkSession, tables_dir: str,
                          min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all valid visits, with their share.

    Counts are exact (a partial-then-final aggregation per user), so the share is
    exact too; the total is a scalar subquery over the same counts.
    """
    counts = visits_per_user(load_visits(spark, tables_dir, columns=["user_id"]))
    total = counts.agg(F.sum("visits")).scalar()
    return (counts.select("user_id", (F.col("visits") / total).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))


def monthly_visitors_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid visits and distinct visitors per UTC month of arrival and source."""
    visits = load_visits(spark, tables_dir, columns=["user_id", "source", "logged_at"]) \
        .withColumn("month", month_label(utc_date(F.col("logged_at"))))
    return (visits.groupBy("month", "source")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("user_id").alias("visitors")))


def purchase_category_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged purchases (every valid line) and distinct buyers per UTC month and category."""
    purchases = (load_purchases(spark, tables_dir, columns=["user_id", "category", "logged_at"])
                 .where(F.col("category") != "")
                 .withColumn("month", month_label(utc_date(F.col("logged_at")))))
    return (purchases.groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct("user_id").alias("buyers")))


def approx_distinct_visitors_by_source(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per source (1% standard error)."""
    return (load_visits(spark, tables_dir, dedupe=False, columns=["user_id", "source"])
            .groupBy("source")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("visitors_estimate")))


def approx_distinct_buyers_by_category(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per category over all valid purchases."""
    return (load_purchases(spark, tables_dir, dedupe=False, columns=["user_id", "category"])
            .where(F.col("category") != "")
            .groupBy("category")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("buyers_estimate")))


# ---------------------------------------------------------- delivery quality

def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and file: lines delivered more than once, and the extra copies."""
    def repeats(name: str, log: str) -> DataFrame:
        raw = read_table(spark, tables_dir, name).select("file_name", "line_no")
        return (raw.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).withColumn("log_name", F.lit(log)))
    both = repeats("visit_log", "visit").unionByName(repeats("purchase_log", "purchase"))
    return (both.groupBy("log_name", "file_name")
            .agg(F.count(F.lit(1)).alias("lines_repeated"),
                 F.sum(F.col("n") - 1).alias("extra_rows")))


def late_visit_lines(spark: SparkSession, tables_dir: str,
                     tolerance_seconds: int = 3600) -> DataFrame:
    """Lines logged more than ``tolerance_seconds`` before an earlier line of their file."""
    lines = read_table(spark, tables_dir, "visit_log").select("file_name", "line_no", "logged_at")
    micros = lines.withColumn("t", F.unix_micros("logged_at"))
    # copies of a line are identical, so they are dropped inside the operator's own
    # partitioning instead of by a shuffle of their own
    with_prior = prefix_max_before(micros, "file_name", "line_no", "t", out="prior_t",
                                   distinct_rows=True)
    lag = (F.col("prior_t") - F.col("t")) / F.lit(1_000_000.0)
    return (with_prior.where(F.col("prior_t") - F.col("t") > tolerance_seconds * 1_000_000)
            .select("file_name", "line_no", "logged_at", lag.alias("lag_seconds")))


def log_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and file: how many distinct lines ended in each outcome.

    Outcomes: ``header`` (line 1), ``skipped`` (empty, or only white space in the
    purchase log), ``valid``, or the refusal reason of a malformed line.  Lines
    re-sent several times count once.  A monitoring view of the collectors: the
    outcomes of a file add up to its number of distinct lines.
    """
    def outcomes(log: str, with_record, skipped) -> DataFrame:
        lines = read_table(spark, tables_dir, f"{log}_log").select(
            "file_name", "line_no", strip_one_cr(F.coalesce("line", F.lit(""))).alias("text"))
        outcome = (F.when(F.col("line_no") == 1, "header").when(skipped(F.col("text")), "skipped")
                   .otherwise(F.coalesce("reason", F.lit("valid"))))
        return (with_record(lines, "text").select("file_name", "line_no", outcome.alias("outcome"))
                .distinct().withColumn("log_name", F.lit(log)))
    both = outcomes("visit", with_visit_record, lambda t: t == "").unionByName(
        outcomes("purchase", with_purchase_record, is_blank))
    return (both.groupBy("log_name", "file_name", "outcome")
            .agg(F.count(F.lit(1)).alias("lines")))

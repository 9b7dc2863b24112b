"""The purchase funnel kept current as logs are delivered, and the changes each delivery makes.

The funnel's state lies below one folder, as versions that are published whole
(``shoplens.sources.sinks``).  Each adds what one run read: the new visits, the last
purchase line of each user in it, the changes of the funnel and the time of the
last delivery.  A stopped run leaves no version, so the next one reads its deliveries
again; a delivery that was read changes nothing when it is seen again.

A run works out all of its deliveries at once.  The categories that a user had after
each of them fit in one row; joined to that user's visits, stored or new, it gives every
change.  Visits of users whose category stays the same are not touched, except new ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.logs import purchases_from, visits_from
from shoplens.plans.upsert import latest_rows
from shoplens.session import scratch_path, written
from shoplens.sources.sinks import committed_versions, publish_tables
from shoplens.sources.tables import read_table

VISITS = "file_name string, line_no bigint, user_id string, source string, delivered_at timestamp"
LOOKUP = "user_id string, category string, last_file_name string, last_line_no bigint"
CHANGES = ("delivered_at timestamp, file_name string, line_no bigint, change string, user_id string, source string, "
           "category string")
PROGRESS = "delivered_at timestamp"


def read_state(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of one table in all versions below ``root``."""
    paths = [f"{v}/{name}" for v in committed_versions(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def first_deliveries(visits: DataFrame) -> DataFrame:
    """One row per line, with the time it was first delivered."""
    return visits.groupBy("file_name", "line_no", "user_id", "source").agg(F.min("delivered_at").alias("delivered_at"))


def category_steps(purchases: DataFrame, lookup: DataFrame) -> DataFrame:
    """``steps`` per user: after which deliveries another category counts, and which one counted before.

    ``lookup`` has the last purchase line of earlier deliveries; it gives a first step
    without a time.  No category counts where the last one is null or empty.
    """
    line = lambda name, number: F.struct(F.col(name).alias("file_name"), F.col(number).alias("line_no"), "category")
    lasts = (purchases.groupBy("user_id", "delivered_at").agg(F.max(line("file_name", "line_no")).alias("last"))
             .unionByName(lookup.select("user_id", F.lit(None).cast("timestamp").alias("delivered_at"),
                                        line("last_file_name", "last_line_no").alias("last"))))
    in_turn = Window.partitionBy("user_id").orderBy("delivered_at")
    known = lasts.withColumn("last", F.max("last").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    steps = (known.select("user_id", "delivered_at", F.when(F.col("last.category") != "", F.col("last.category")).alias("category"))
             .withColumn("before", F.lag("category").over(in_turn)).where(~F.col("before").eqNullSafe(F.col("category"))))
    return steps.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("delivered_at", "before", "category"))).alias("steps"))


def funnel_changes(visits: DataFrame, steps: DataFrame) -> DataFrame:
    """CHANGES of ``visits``, whose ``delivered_at`` is null if an earlier run has placed them already."""
    came = F.col("delivered_at")
    step = lambda at, before, category: F.struct(at.alias("at"), before.alias("before"), category.alias("category"))

    def later(s: Column) -> Column:
        return s["delivered_at"].isNotNull() & (came.isNull() | (s["delivered_at"] > came))

    held = F.element_at(F.filter("steps", lambda s: ~later(s)), -1)["category"]
    entry = F.filter(F.array(step(came, F.lit(None).cast("string"), F.col("held"))),
                     lambda s: s["at"].isNotNull() & s["category"].isNotNull())
    after = F.transform(F.filter("steps", later), lambda s: step(s["delivered_at"], s["before"], s["category"]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("category").isNull(), "removed").otherwise("retagged")
    return (visits.join(steps, "user_id").withColumn("held", F.when(F.size(F.filter("steps", lambda s: ~later(s))) > 0, held))
            .select("file_name", "line_no", "user_id", "source", F.inline(F.concat(entry, after)))
            .select(F.col("at").alias("delivered_at"), "file_name", "line_no", change.alias("change"), "user_id", "source",
                    "category"))


def update_funnel(spark: SparkSession, visit_lines: DataFrame, purchase_lines: DataFrame, root: str) -> None:
    """Bring the funnel below ``root`` up to date with all deliveries after the last one it has seen."""
    done = read_state(spark, root, "progress", PROGRESS).agg(F.max("delivered_at")).first()[0]
    pending = lambda lines: lines.where(F.col("delivered_at") > done) if done else lines
    visit_lines, purchase_lines = pending(visit_lines), pending(purchase_lines)
    latest = visit_lines.select("delivered_at").union(purchase_lines.select("delivered_at")).agg(
        F.max("delivered_at").alias("delivered_at")).where("delivered_at is not null")
    if latest.isEmpty():
        return
    stored = read_state(spark, root, "visits", VISITS)
    visits = written(
        first_deliveries(visits_from(visit_lines, False, ["file_name", "line_no", "user_id", "source", "delivered_at"]))
        .join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"), "new-visits")
    purchases = written(purchases_from(purchase_lines, False, ["file_name", "line_no", "user_id", "category", "delivered_at"]),
                        "new-purchases")
    lookup = latest_rows(read_state(spark, root, "lookup", LOOKUP))
    steps = written(category_steps(purchases, lookup), "category-steps")
    touched = steps.where(F.exists("steps", lambda s: s["delivered_at"].isNotNull()))
    placed = funnel_changes(stored.withColumn("delivered_at", F.lit(None).cast("timestamp")), touched)
    winners = latest_rows(purchases.select("user_id", "category", F.col("file_name").alias("last_file_name"),
                                           F.col("line_no").alias("last_line_no")))
    publish_tables(spark, {"visits": visits, "lookup": winners, "changes": funnel_changes(visits, steps).union(placed),
                           "progress": latest}, root)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes of the funnel below ``root``."""
    return read_state(spark, root, "changes", CHANGES)


def current_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The funnel below ``root`` after its last delivery: the last change of each visit that isn't a removal."""
    last = F.max_by(F.struct("user_id", "source", "category"), "delivered_at")
    return (read_changes(spark, root).groupBy("file_name", "line_no").agg(last.alias("last"))
            .where(F.col("last.category").isNotNull()).select("file_name", "line_no", "last.*"))


def funnel_change_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The visits that each delivery of the logs added to the funnel, retagged or removed.

    ``root`` defaults to a new folder below the cluster's shared checkpoint folder;
    pass a fixed one to go on from the deliveries read before.
    """
    root = root or scratch_path(spark, f"funnel_state-{uuid.uuid4().hex}")
    update_funnel(spark, read_table(spark, tables_dir, "visit_deliveries"), read_table(spark, tables_dir, "purchase_deliveries"), root)
    return read_changes(spark, root)

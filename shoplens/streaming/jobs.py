"""The streaming jobs.

State lives in the state store (RocksDB when the session uses this package's
defaults), partitioned by key across ``spark.sql.shuffle.partitions`` tasks, and
is checkpointed with the stream's progress, so a restart resumes exactly where
the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, join_checked
from shoplens.plans.logs import buyers, purchases_from, visits_from
from shoplens.plans.plates import VALIDATED_COLUMNS, validate
from shoplens.plans.text import line_feeds
from shoplens.plans.trips import SLOT_VALUES, trip_slots, trips_from
from shoplens.sources.logs import distinct_lines, log_position
from shoplens.streaming.runner import (latest_per_key, per_batch_writer, read_batches,
                                       run_until_drained)

HOUR = "1 hour"
# Lines of a log file that share a row of state, in words of 64.
BLOCK_WORDS = 8


# ---------------------------------------------------------------- funnel

def funnel_rows(visit_lines: DataFrame, lookup: DataFrame,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Funnel rows keyed by visit line, from a stream of raw visit lines.

    The lookup is a static table (materialise it before starting; it is joined
    every batch); it is broadcast only if its measured size is under
    ``max_broadcast_bytes``, so a hot visitor never funnels a micro-batch's share
    of rows into one task when the lookup is small, and a large lookup is
    shuffle-joined instead.  Re-sent copies join identically, so they are
    dropped after the join by a stateful de-duplication on the line key, which
    then remembers only funnel lines, across batches and restarts.
    """
    visits = visits_from(visit_lines, dedupe=False,
                         columns=["file_name", "line_no", "user_id", "source"])
    joined = join_checked(visits, buyers(lookup), "user_id", "inner", max_broadcast_bytes)
    return distinct_lines(joined.select("file_name", "line_no", "user_id", "source",
                                        "category"))


def start_funnel(visit_lines: DataFrame, lookup: DataFrame, output_dir: str,
                 checkpoint_dir: str) -> StreamingQuery:
    """Append funnel rows to a Parquet file sink until the arrived lines are drained."""
    writer = (funnel_rows(visit_lines, lookup).writeStream.format("parquet")
              .outputMode("append").option("path", output_dir))
    return run_until_drained(writer, checkpoint_dir)


def read_funnel(spark: SparkSession, output_dir: str) -> DataFrame:
    """Committed funnel rows (the file sink's log decides what is committed)."""
    return spark.read.parquet(output_dir)


# -------------------------------------------------------- purchase lookup

def lookup_updates(purchase_lines: DataFrame) -> DataFrame:
    """Per-user state: the category of the line with the greatest log position.

    ``max_by`` over the position is order-independent, so late lines and
    re-sent copies land where their position puts them; no de-duplication state
    is needed.
    """
    valid = purchases_from(purchase_lines, dedupe=False,
                           columns=["file_name", "line_no", "user_id", "category"])
    winner = F.max_by(F.struct("category", "file_name", "line_no"), log_position())
    return (valid.groupBy("user_id").agg(winner.alias("w"))
            .select("user_id", F.col("w.category").alias("category"),
                    F.col("w.file_name").alias("last_file_name"),
                    F.col("w.line_no").alias("last_line_no")))


def start_purchase_lookup(purchase_lines: DataFrame, updates_dir: str,
                          checkpoint_dir: str) -> StreamingQuery:
    writer = (lookup_updates(purchase_lines).writeStream.outputMode("update")
              .foreachBatch(per_batch_writer(updates_dir)))
    return run_until_drained(writer, checkpoint_dir)


def read_purchase_lookup(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_per_key(spark, updates_dir, ["user_id"],
                          ["category", "last_file_name", "last_line_no"])


# ------------------------------------------------------------ hourly visits

def hourly_visit_counts(visit_lines: DataFrame) -> DataFrame:
    """Valid visits per hour of arrival, source and block of a file's lines; late lines join their own hour.

    A re-sent line must be known however late it comes.  Instead of each line's key, the
    state keeps one bit per line, BLOCK_WORDS * 64 lines of a file to a row, so that a
    copy sets a bit that is already set, and ``visits`` is the number of bits.
    """
    visits = visits_from(visit_lines, dedupe=False, columns=["file_name", "line_no", "logged_at", "source"])
    bit = F.expr("shiftleft(1L, cast(line_no % 64 as int))")
    word = F.floor(F.col("line_no") / 64)
    words = [F.bit_or(F.when(word % BLOCK_WORDS == i, bit)).alias(f"word_{i}") for i in range(BLOCK_WORDS)]
    seen = (visits.select("*", F.window("logged_at", HOUR)["start"].alias("window_start"),
                          F.floor(word / BLOCK_WORDS).alias("block"))
            .groupBy("window_start", "source", "file_name", "block").agg(*words))
    bits = [F.coalesce(F.bit_count(f"word_{i}"), F.lit(0)) for i in range(BLOCK_WORDS)]
    return seen.select("window_start", "source", "file_name", "block", sum(bits[1:], bits[0]).cast("long").alias("visits"))


def start_hourly_visits(visit_lines: DataFrame, updates_dir: str,
                        checkpoint_dir: str) -> StreamingQuery:
    writer = (hourly_visit_counts(visit_lines).writeStream.outputMode("update")
              .foreachBatch(per_batch_writer(updates_dir)))
    return run_until_drained(writer, checkpoint_dir)


def read_hourly_visits(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Visits per hour and source, added up over the blocks of lines where the stream counts by block."""
    blocks = [c for c in ("file_name", "block") if c in spark.read.parquet(updates_dir).columns]
    current = latest_per_key(spark, updates_dir, ["window_start", "source", *blocks], ["visits"])
    return current.groupBy("window_start", "source").agg(F.sum("visits").alias("visits"))


def hourly_visits_with_watermark(visit_lines: DataFrame, delay: str = HOUR) -> DataFrame:
    """Hourly visits per source that close ``delay`` after their hour ends.

    Once the watermark (latest arrival seen minus ``delay``) passes the end of an
    hour, its state is dropped and lines arriving for it later are discarded.
    Hours still open are emitted as they change, so none is missing when the
    stream stops.  Copies are removed within the watermark, so this state is
    bounded too.
    """
    body = (visit_lines.where(F.col("line_no") > 1).withWatermark("logged_at", delay)
            .dropDuplicatesWithinWatermark(["file_name", "line_no"]))
    visits = visits_from(body, dedupe=False)
    return (visits.groupBy(F.window("logged_at", HOUR).alias("w"), "source")
            .agg(F.count(F.lit(1)).alias("visits"))
            .select(F.col("w.start").alias("window_start"), "source", "visits"))


def start_hourly_visits_with_watermark(visit_lines: DataFrame, updates_dir: str,
                                       checkpoint_dir: str, delay: str = HOUR) -> StreamingQuery:
    """Write the hours that each micro-batch changes; read them with ``read_hourly_visits``."""
    writer = (hourly_visits_with_watermark(visit_lines, delay).writeStream.outputMode("update")
              .foreachBatch(per_batch_writer(updates_dir)))
    return run_until_drained(writer, checkpoint_dir)


# --------------------------------------------------------------- plates

def start_plate_validation(reads: DataFrame, valid_dir: str, invalid_dir: str,
                           checkpoint_dir: str) -> StreamingQuery:
    """Validate plate reads and route them to a valid and an invalid output.

    Each micro-batch is validated once, cached, and written to both outputs
    under its batch id, so a replayed batch overwrites its own folders.
    """
    valid_writer, invalid_writer = per_batch_writer(valid_dir), per_batch_writer(invalid_dir)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid_writer(batch.where("is_valid"), batch_id)
        invalid_writer(batch.where("not is_valid"), batch_id)
        batch.unpersist()

    writer = (validate(reads).select(*VALIDATED_COLUMNS).writeStream
              .outputMode("append").foreachBatch(route))
    return run_until_drained(writer, checkpoint_dir)


def read_plate_validation(spark: SparkSession, valid_dir: str, invalid_dir: str) -> DataFrame:
    return (read_batches(spark, valid_dir).select(*VALIDATED_COLUMNS)
            .unionByName(read_batches(spark, invalid_dir).select(*VALIDATED_COLUMNS)))


def camera_hour_counts(reads: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Reads and valid reads per camera and hour of read time.

    Without ``allowed_lateness`` every late read still reaches its hour (state
    kept for every hour); with it, hours older than the watermark are finalised
    and their state dropped.
    """
    if allowed_lateness:
        reads = reads.withWatermark("read_at", allowed_lateness)
    checked = validate(reads)
    return (checked.groupBy("camera_id", F.window("read_at", HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("reads"),
                 F.count(F.when(F.col("is_valid"), 1)).alias("valid_reads"))
            .select("camera_id", F.col("w.start").alias("window_start"), "reads", "valid_reads"))


def start_camera_hour_counts(reads: DataFrame, updates_dir: str, checkpoint_dir: str,
                             allowed_lateness: str | None = None) -> StreamingQuery:
    writer = (camera_hour_counts(reads, allowed_lateness).writeStream.outputMode("update")
              .foreachBatch(per_batch_writer(updates_dir)))
    return run_until_drained(writer, checkpoint_dir)


def read_camera_hour_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_per_key(spark, updates_dir, ["camera_id", "window_start"],
                          ["reads", "valid_reads"])


def start_plate_trips(reads: DataFrame, updates_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the half hours that trips are made of current; a late read may extend a trip or join two."""
    writer = trip_slots(reads).writeStream.outputMode("update").foreachBatch(per_batch_writer(updates_dir))
    return run_until_drained(writer, checkpoint_dir)


def read_plate_trips(spark: SparkSession, updates_dir: str) -> DataFrame:
    return trips_from(latest_per_key(spark, updates_dir, ["car_id", "slot"], SLOT_VALUES))


# ----------------------------------------------------------- line count

def running_line_count(files: DataFrame) -> DataFrame:
    """One running row: distinct files seen and their line feeds (a file counts once)."""
    first_copy = (files.select("file_name", line_feeds(F.col("content")).alias("feeds"))
                  .dropDuplicates(["file_name"]))
    return first_copy.agg(F.count(F.lit(1)).alias("files"),
                          F.coalesce(F.sum("feeds"), F.lit(0))
                          .cast("bigint").alias("lines"))


def start_line_count(files: DataFrame, updates_dir: str, checkpoint_dir: str) -> StreamingQuery:
    writer = (running_line_count(files).writeStream.outputMode("update")
              .foreachBatch(per_batch_writer(updates_dir)))
    return run_until_drained(writer, checkpoint_dir)


def read_line_count(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_per_key(spark, updates_dir, [], ["files", "lines"])

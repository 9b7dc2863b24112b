"""Trips of vehicles, made of camera reads that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sessions import slot, with_session
from shoplens.plans.plates import validate
from shoplens.sources.tables import read_table

GAP_SECONDS = 1800
SLOT_VALUES = ["started", "ended", "reads", "cameras"]


def trip_slots(reads: DataFrame) -> DataFrame:
    """Valid reads summed up per vehicle and half hour; ``reads`` may be a stream."""
    read = F.struct("read_at", "read_id", "camera_id")
    return (validate(reads).where("is_valid").groupBy("car_id", slot("read_at", GAP_SECONDS).alias("slot"))
            .agg(F.min(read).alias("started"), F.max(read).alias("ended"), F.count(F.lit(1)).alias("reads"),
                 F.collect_set("camera_id").alias("cameras")))


def trips_from(slots: DataFrame) -> DataFrame:
    """One row per trip, with its first and last camera, its reads and the number of its cameras."""
    timed = slots.withColumns({"first_at": F.col("started.read_at"), "last_at": F.col("ended.read_at")})
    trips = (with_session(timed, "car_id", "first_at", "last_at", GAP_SECONDS).groupBy("car_id", "session")
             .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("reads").alias("reads"),
                  F.flatten(F.collect_list("cameras")).alias("cameras")))
    return trips.select("car_id", F.col("started.read_at").alias("started_at"), F.col("ended.read_at").alias("ended_at"),
                        F.col("started.camera_id").alias("first_camera"), F.col("ended.camera_id").alias("last_camera"), "reads",
                        F.size(F.array_distinct("cameras")).cast("long").alias("cameras"))


def plate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips: reads of one vehicle, each less than half an hour after the one before."""
    return trips_from(trip_slots(read_table(spark, tables_dir, "plate_reads")))

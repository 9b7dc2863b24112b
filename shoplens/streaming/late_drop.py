"""Hourly visits per source over a stream, without lines whose hour has closed.

An hour closes once the latest arrival time seen in earlier micro-batches lies more
than a delay past its end.  Spark's own watermark may still let lines in one
micro-batch later; here the rule holds to the line, as each micro-batch works it out
from tables of the ones before it:

* ``latest``: the greatest arrival time among its valid lines;
* ``lines``: the lines it counted, so that re-sent ones are known while their hour is
  open (later they are dropped with it, so older ones are not read);
* ``counts``: its visits per hour and source, which add up to the result.

Each is a folder per micro-batch that is replaced when a batch is repeated after
a failure, and a batch reads only folders of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.logs import visits_from
from shoplens.session import written
from shoplens.streaming.runner import BATCH_COLUMN, per_batch_writer, run_until_drained


def start_hourly_visits_on_time(visit_lines: DataFrame, state_dir: str, checkpoint_dir: str,
                                delay: str = "1 hour") -> StreamingQuery:
    """Count what has arrived; read the result with ``read_hourly_visits_on_time``."""
    writers = {name: per_batch_writer(f"{state_dir}/{name}") for name in ("lines", "counts", "latest")}

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        visits = written(visits_from(batch, columns=["file_name", "line_no", "logged_at", "source"]), "visits")
        kept = visits.select("file_name", "line_no", "source", F.window("logged_at", "1 hour")["start"].alias("window_start"))
        earlier = lambda name: spark.read.parquet(f"{state_dir}/{name}").where(F.col(BATCH_COLUMN) < batch_id)
        if batch_id:
            closed = earlier("latest").agg((F.max("logged_at") - F.expr(f"interval {delay}") - F.expr("interval 1 hour")).alias("hour")).first()["hour"]
            if closed:
                still_open = F.col("window_start") > closed
                known = earlier("lines").where(still_open).select("file_name", "line_no")
                kept = kept.where(still_open).join(known, ["file_name", "line_no"], "left_anti")
        kept = written(kept, "kept")
        writers["lines"](kept.select("file_name", "line_no", "window_start"), batch_id)
        writers["counts"](kept.groupBy("window_start", "source").agg(F.count(F.lit(1)).alias("visits")), batch_id)
        writers["latest"](visits.agg(F.max("logged_at").alias("logged_at")), batch_id)

    return run_until_drained(visit_lines.writeStream.foreachBatch(count), checkpoint_dir)


def read_hourly_visits_on_time(spark: SparkSession, state_dir: str) -> DataFrame:
    """``window_start``, ``source`` and ``visits`` of all hours with a line in time, open ones included."""
    return (spark.read.parquet(f"{state_dir}/counts").groupBy("window_start", "source")
            .agg(F.sum("visits").alias("visits")))

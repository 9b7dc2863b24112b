"""Plumbing shared by the streaming jobs: sources, idempotent batch sinks, read-back.

Sinks are written so that a restart from the checkpoint neither loses nor repeats
rows:

* append-only results go to Spark's file sink, which records committed files in
  its own log (``_spark_metadata``) keyed by batch id;
* results written with ``foreachBatch`` go to a folder per micro-batch,
  ``batch_id=<n>``, overwritten whole when the same batch is replayed after a
  failure -- so a replay replaces, never doubles;
* running aggregates are emitted in *update* mode: each batch writes only the
  keys it changed, with their complete new values, and the current table is, per
  key, the row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.sources.tables import SCHEMAS

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with ``table``'s schema.

    Files are taken oldest first; ``files_per_batch`` caps each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    return stream.select(*[c.split(" ")[0] for c in SCHEMAS[table].split(", ")])


def run_until_drained(writer: DataStreamWriter, checkpoint_dir: str,
                      query_name: str | None = None) -> StreamingQuery:
    """Process everything available now from the checkpointed position, then stop."""
    w = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def per_batch_writer(output_dir: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<output_dir>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{output_dir}/{BATCH_COLUMN}={batch_id}")
    return write


def latest_per_key(spark: SparkSession, updates_dir: str, keys: list[str],
                   values: list[str]) -> DataFrame:
    """Current table from update-mode batches: per key, the row of the latest batch."""
    updates = spark.read.parquet(updates_dir)
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN))
    return (updates.groupBy(*keys).agg(winner.alias("w"))
            .select(*keys, *[F.col(f"w.{v}").alias(v) for v in values]))


def read_batches(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows written by ``per_batch_writer``, without the batch column."""
    return spark.read.parquet(output_dir).drop(BATCH_COLUMN)

"""Session construction and cluster-wide folder settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on or benefits from.  ANSI mode makes
# bad casts fail loudly (parsers use try_* forms on purpose); AQE coalesces small
# shuffles, splits skewed join partitions and turns joins into broadcasts once the
# real size of a side is known.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's defaults.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; locally pass
    ``local[N]``.  ``shuffle_partitions`` should be sized so one shuffle partition
    holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, intermediate tables and streaming checkpoints go below it.  A
    local session without the setting (a test run on one machine) gets a fresh
    folder, kept as the context's checkpoint folder so later calls agree; on a
    cluster the setting is required, since a machine-local folder is not visible
    to other executors.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if current:
        return (named or current).rstrip("/")
    if not named:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        named = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    context.setCheckpointDir(named)
    return named.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for job-owned intermediate tables."""
    return os.path.join(shared_folder(spark), *parts)


def tasks_for(spark: SparkSession, rows: int, most: int = 250_000) -> int:
    """How many tasks to deal ``rows`` to, so that none gets many more than ``most``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // most))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A table read back has no partitioning, so adaptive execution can split a hot
    key when it is joined; an aggregate joined directly keeps its key in one task.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

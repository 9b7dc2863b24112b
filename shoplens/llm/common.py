"""Helpers shared by the corpus operators: tables on shared storage, connected groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import scratch_path

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Row keys up to this many are sent to all executors instead of moving texts to them.
BROADCAST_ROWS = 2_000_000


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table below ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and lets adaptive execution
    split a hot key when the table is joined, since it has no partitioning left.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcasting if it is counted to have at most BROADCAST_ROWS rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def connected_groups(links: DataFrame, name: str = "groups") -> DataFrame:
    """Union-find over ``links`` (a, b: long) as repeated joins.

    Returns ``node``, ``root``: one row per node that has a link; nodes share a
    root exactly when a chain of links connects them.  Each pass hangs every node
    below its neighbour of the smallest hash and replaces the links by links
    between parents, so the links left shrink by a constant factor, whatever the
    shape of the groups.  Nothing is collected but whether links are left.
    """
    links = stage(links.filter("a <> b").select("a", "b").distinct(), f"{name}-links")
    roots = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select(F.col("b"), F.col("a")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("n"))
        parents = stage(
            both.groupBy("a").agg(F.min(order("b")).alias("least"))
            .select(F.col("a").alias("node"),
                    F.least(F.col("least"), order("a").alias("own"))["n"].alias("parent")),
            f"{name}-parents")
        up = lambda side: parents.select(F.col("node").alias(side), F.col("parent").alias(f"up_{side}"))
        links = stage(
            links.join(up("a"), "a").join(up("b"), "b")
            .select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
            .filter("a <> b").distinct(), f"{name}-links")
        if roots is None:
            roots = parents.select("node", F.col("parent").alias("root"))
        else:
            roots = stage(
                roots.join(parents.select(F.col("node").alias("root"), "parent"), "root", "left")
                .select("node", F.coalesce("parent", "root").alias("root")), f"{name}-roots")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots

"""Runs of equal values among the rows of a key, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.asof import SPLIT_ROWS
from shoplens.session import written

BLOCK_ROWS = 65_536


def value_runs(rows: DataFrame, key: str, order: list[str], value: str, split_rows: int = SPLIT_ROWS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per run of successive rows of a key with the same ``value``; null equals only null.

    Returns ``key``, ``value``, ``start`` and ``next`` (the places, as structs of ``order``,
    where the run and the one after it begin; null after the last) and ``rows``.

    A key with more than ``split_rows`` rows is cut into blocks of up to ``block_rows``
    by its last ``order`` column, a number.  Blocks are worked on apart; what one must
    know of the others, the value before it, the rows before it and where the next run
    begins, comes from a table with one row per block.
    """
    split = F.broadcast(rows.groupBy(key).count().where(F.col("count") > split_rows).select(key, F.lit(True).alias("__split")))
    number = F.floor(F.col(order[-1]) / block_rows).cast("string")
    block = F.when(F.col("__split"), F.concat_ws("/", *order[:-1], number)).otherwise("")
    in_block = Window.partitionBy(key, "__block").orderBy("at")
    placed = rows.join(split, key, "left").select(key, block.alias("__block"), F.struct(*order).alias("at"), F.struct(value).alias("v"))
    lines = placed.select("*", F.lag("v").over(in_block).alias("before"), F.row_number().over(in_block).alias("n"),
                          F.count("at").over(Window.partitionBy(key, "__block")).alias("size"))

    in_key = Window.partitionBy(key).orderBy("at")
    blocks = (placed.where("__block <> ''").groupBy(key, "__block")
              .agg(F.min("at").alias("at"), F.max_by("v", "at").alias("last"), F.count("at").alias("size"))
              .select(key, "__block", F.lag("last").over(in_key).alias("entering"),
                      F.sum("size").over(in_key.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                      F.sum("size").over(Window.partitionBy(key)).alias("total")))
    before = F.coalesce("before", "entering")
    starts = written(
        lines.join(blocks, [key, "__block"], "left").where(before.isNull() | ~before.eqNullSafe(F.col("v")))
        .select(key, "__block", "at", "v", (F.coalesce("earlier", F.lit(0)) + F.col("n")).alias("n"),
                F.coalesce("total", "size").alias("total")), "runs")

    begins = F.struct("at", "n")
    following = (starts.where("__block <> ''").groupBy(key, "__block").agg(F.min(begins).alias("begins"))
                 .select(key, "__block", F.lead("begins").over(Window.partitionBy(key).orderBy("begins")).alias("beyond")))
    end = F.coalesce("next", "beyond")
    return (starts.withColumn("next", F.lead(begins).over(in_block)).join(following, [key, "__block"], "left")
            .select(key, F.col("v")[value].alias(value), F.col("at").alias("start"), end["at"].alias("next"),
                    (F.coalesce(end["n"], F.col("total") + 1) - F.col("n")).alias("rows")))

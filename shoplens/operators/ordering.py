"""Order-dependent operators that stay distributed: top-k and a blocked prefix maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import tasks_for


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position`` column.

    ``orderBy().limit(k)`` plans as a per-task top-k followed by a merge of at most
    ``k`` rows per task, so nothing but ``k`` rows per task ever meets in one
    place; numbering those ``k`` rows afterwards is a window over ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def prefix_max_before(df: DataFrame, group: str, order: str, value: str,
                      out: str = "prior_max", block_size: int = 65_536,
                      distinct_rows: bool = False) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same ``group`` with smaller ``order``.

    A plain window partitioned by ``group`` would put a whole group -- a whole log
    file, possibly a third of the table -- into one task.  Instead rows are cut
    into blocks of ``block_size`` consecutive ``order`` values:

    1. per (group, block) the block maximum (a distributed aggregation);
    2. per block the maximum over all earlier blocks of its group (a window over
       the small block table, one row per ``block_size`` input rows);
    3. per row the running maximum inside its own block (a window whose
       partitions never exceed ``block_size`` rows);

    and the answer is the larger of 2 and 3.  ``order`` values must be unique
    within a group; ``distinct_rows`` first drops repeated rows, inside the same
    partitioning by (group, block) that the window needs, so the rows are
    shuffled once.  The number of tasks follows the number of rows, so that the memory
    of one doesn't grow with the table.
    """
    block = F.floor(F.col(order) / F.lit(block_size)).alias("__block")
    based = df.withColumn("__block", block)
    with_block = based.repartition(tasks_for(df.sparkSession, df.count()), group, "__block")
    if distinct_rows:
        with_block = with_block.distinct()
    # block maxima straight from the input: partial maxima per task, then a small shuffle
    blocks = (based.groupBy(group, "__block").agg(F.max(value).alias("__bmax"))
              .withColumn("__before_block",
                          F.max("__bmax").over(Window.partitionBy(group).orderBy("__block")
                                               .rowsBetween(Window.unboundedPreceding, -1)))
              .drop("__bmax"))
    inside = F.max(value).over(Window.partitionBy(group, "__block").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    rows = with_block.withColumn("__inside", inside)
    joined = rows.join(blocks, [group, "__block"], "inner")
    prior = F.greatest(F.col("__inside"), F.col("__before_block"))
    return joined.withColumn(out, prior).drop("__block", "__inside", "__before_block")

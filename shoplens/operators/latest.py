"""Last write wins by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: Column, values: list[str],
                  first_alias: str | None = None) -> DataFrame:
    """One row per ``key`` carrying ``values`` from the row with the greatest ``order``.

    ``max_by`` keeps the winner's value even when it is null (an earlier non-null
    value never fills it in).  All values are carried in one struct so they come
    from the same row.  The aggregation is partial-then-final, so a key with a
    huge number of rows is reduced inside each task before the shuffle.
    ``first_alias`` optionally adds the smallest ``order`` (first appearance).
    """
    carried = F.struct(*[F.col(v) for v in values], order.alias("__order"))
    aggs = [F.max_by(carried, order).alias("__win")]
    if first_alias:
        aggs.append(F.min(order).alias(first_alias))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col("__win")[v].alias(v) for v in values],
                      F.col("__win")["__order"].alias("last_position"),
                      *([first_alias] if first_alias else []))

"""For each row the latest event of the same key at or before the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key with more events than this is cut into spans of time.  At most one key per
# so many events can have that many, which bounds the list of such keys.
SPLIT_ROWS = 1_000_000
SPAN_SECONDS = 3600


def with_latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, order: list[str],
                       values: list[str], split_rows: int = SPLIT_ROWS,
                       span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """``rows`` with ``latest``, a struct of ``time`` and ``values`` of the latest event, or null.

    Rows and events meet in one table sorted by key and time, so none is joined with
    each of its key's events.  Among events of one time the greatest by ``order``
    counts; equal events change nothing.  Both tables are read more than once
    and should be cheap to read.

    A key with more than ``split_rows`` events is cut into spans of ``span_seconds``,
    each sorted by a task of its own.  The latest event of all earlier spans enters a
    span that has rows as its first event.
    """
    split = F.broadcast(events.groupBy(key).count().where(F.col("count") > split_rows)
                        .select(key, F.lit(True).alias("__split")))

    def placed(df: DataFrame) -> DataFrame:
        """Adds ``__at``, the time in microseconds, and ``__span``, null unless the key is cut."""
        at = F.unix_micros(time)
        span = F.floor(at / (span_seconds * 1_000_000))
        return (df.join(split, key, "left").withColumn("__at", at)
                .withColumn("__span", F.when(F.col("__split"), span)).drop("__split"))

    event = F.struct(time, *order, *[v for v in values if v not in order]).alias("__event")
    seen = placed(events).select(key, "__span", "__at", event)
    asked = placed(rows.select(F.struct(*rows.columns).alias("__row"), key, time)).select(key, "__span", "__at", "__row")

    cut = F.col("__span").isNotNull()
    ends = (seen.where(cut).select(key, "__span", "__event", F.lit(False).alias("__asked"))
            .unionByName(asked.where(cut).select(key, "__span", F.lit(True).alias("__asked")), True)
            .groupBy(key, "__span").agg(F.max("__event").alias("__event"), F.max("__asked").alias("__asked")))
    earlier = Window.partitionBy(key).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.withColumn("__event", F.max("__event").over(earlier))
               .where(F.col("__asked") & F.col("__event").isNotNull()).select(key, "__span", "__event"))

    # The time of a carried event is left null, which sorts it first.
    line = asked.unionByName(seen, True).unionByName(carried, True)
    so_far = Window.partitionBy(key, "__span").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (line.withColumn("latest", F.max("__event").over(so_far)).where(F.col("__row").isNotNull())
            .select("__row.*", F.when(F.col("latest").isNotNull(), F.struct(
                *[F.col("latest")[c].alias(c) for c in (time, *values)])).alias("latest")))

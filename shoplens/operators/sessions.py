"""Sessions: events of one key that follow each other within a gap.

Events that fall into the same slot, a span of time as long as the gap, are always
less than the gap apart.  So they are first summed up per slot, in each task before
anything is shuffled; a key then has one row per slot, however many events it has, and
sessions are joined from slots.  Slots can also be kept current by a stream: a late event
changes its slot, and with it the sessions it extends or joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot(time: str, gap_seconds: int) -> Column:
    """The number of the slot that an event's time falls into."""
    return F.floor(F.unix_micros(time) / (gap_seconds * 1_000_000))


def with_session(slots: DataFrame, key: str, first: str, last: str, gap_seconds: int) -> DataFrame:
    """``slots`` with ``session``, the start of the session that each belongs to.

    ``first`` and ``last`` are the times of a slot's first and last event.  A session goes
    on while each event comes less than the gap after the one before.
    """
    in_turn = Window.partitionBy(key).orderBy(first)
    wait = F.unix_micros(first) - F.unix_micros(F.lag(last).over(in_turn))
    begins = F.when(wait.isNull() | (wait >= gap_seconds * 1_000_000), F.col(first))
    return slots.withColumn("__begins", begins).withColumn(
        "session", F.max("__begins").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("__begins")

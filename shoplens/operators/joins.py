"""Joins that broadcast a side only after measuring it.

Batch plans leave this to AQE, which measures shuffle outputs at run time.
Streaming micro-batches run without AQE, so a stream joined to a static table
would be planned from estimates alone.  ``join_checked`` measures the static side
(it should be materialised, so this is one cheap pass), broadcasts it when it is
under ``max_bytes`` and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
FIXED_FIELD_BYTES = 8


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: string bytes plus a fixed cost per field."""
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
             if isinstance(f.dataType, StringType) else F.lit(FIXED_FIELD_BYTES)
             for f in df.schema.fields]
    per_row = sum(sizes[1:], sizes[0]) + F.lit(ROW_OVERHEAD_BYTES) if sizes \
        else F.lit(ROW_OVERHEAD_BYTES)
    total = df.agg(F.coalesce(F.sum(per_row), F.lit(0)).alias("bytes")).first()["bytes"]
    return int(total)


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``big.join(small)``, broadcasting ``small`` only when measured under ``max_bytes``."""
    if measured_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)

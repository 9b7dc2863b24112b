"""Embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows of ``table`` that hold a whole vector.

    Vectors that are null or empty, or hold a null, infinite or NaN entry, are left
    out.  So are those whose length isn't the commonest one (of several, the
    greatest): they belong to another space.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = table.select("vec_id", "embedding").filter((F.size("embedding") > 0) & F.forall("embedding", finite))
    lengths = whole.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return whole.filter(F.size("embedding") == (common or 0))


def whole_numbers(column: pa.Array, scale: int, shift: int = 0) -> np.ndarray:
    """One row per vector: ``floor(scale * entry) + shift`` of each entry taken as a double."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() >= 2.0**62:
        raise OverflowError("a vector's entry is too large for whole numbers of 64 bits")
    return scaled.astype(np.int64).reshape(len(column), -1) + shift


def check_products(largest: float, terms: int) -> None:
    """Refuse sums of ``terms`` products of up to ``largest`` that 64 bits may not hold."""
    if largest * terms >= 2.0**63:
        raise OverflowError("products of these vectors don't fit whole numbers of 64 bits")

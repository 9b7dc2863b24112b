"""Filtering on an expensive computed column without recomputing it.

Catalyst pushes a ``Filter`` below the ``Project`` that defines the column it
tests by substituting the column's expression, so a filter on, say, a parse
verdict evaluates the whole parse once in the filter and again in the projection
above it.  Predicates on a generator's output cannot be pushed below the
generator, so ``keep_rows`` emits each row through ``inline`` of a zero- or
one-element array: the flag is computed once, in the projection, and the row is
dropped right there.  ``inline`` runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, keep: Column, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``keep`` is true, with ``columns`` (default: all)."""
    cols = columns or df.columns
    flagged = df.withColumn("__keep", keep)
    rows = F.filter(F.array(F.struct(*[F.col(c) for c in cols], F.col("__keep"))),
                    lambda r: F.coalesce(r["__keep"], F.lit(False)))
    return flagged.select(F.inline(rows)).drop("__keep")

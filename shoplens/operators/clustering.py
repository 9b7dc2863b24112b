"""Iterative nearest-centre clustering (Lloyd's algorithm) with a fixed start.

Spark ML's ``KMeans`` picks its own initial centres and stops on a tolerance;
this operator starts from given points, breaks distance ties towards the lower
centre number and stops only when no point changes cluster.

Each iteration is one pass over the points: the ``k`` centres are literals in the
assignment expression (no join, nothing broadcast but ``k`` numbers), and one
global aggregation returns ``k`` sums and counts to the driver.  Sums are taken
over exact decimals, so the centres -- and therefore the stopping test -- do not
depend on how the points are partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,8)"


def nearest(centres: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """Index of the nearest centre, ties to the lower index."""
    dist = [F.struct(((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))).alias("d"),
                     F.lit(j).alias("j")) for j, (cx, cy) in enumerate(centres)]
    return (F.least(*dist) if len(dist) > 1 else dist[0])["j"]


def lloyd(points: DataFrame, key: str, x: str, y: str, k: int = 4) -> DataFrame:
    """Cluster ``points`` (one row per ``key``) on ``(x, y)``.

    Initial centres are the points of the ``k`` smallest keys, numbered 0..k-1 in
    key order.  Returns ``key, cluster, center_x, center_y``.  With fewer than
    ``k`` points each point is its own cluster.  ``points`` should be a
    materialised table: it is read once per iteration.
    """
    pts = points.select(key, F.col(x).cast("double").alias("x"),
                        F.col(y).cast("double").alias("y"))
    first = pts.orderBy(key).limit(k).collect()
    if len(first) < k:
        own = {getattr(r, key): (i, r.x, r.y) for i, r in enumerate(first)}
        cluster = F.lit(None).cast("int")
        cx = cy = F.lit(None).cast("double")
        for kid, (i, px, py) in own.items():
            hit = F.col(key) == F.lit(kid)
            cluster = F.when(hit, F.lit(i)).otherwise(cluster)
            cx, cy = F.when(hit, F.lit(px)).otherwise(cx), F.when(hit, F.lit(py)).otherwise(cy)
        return pts.select(key, cluster.alias("cluster"), cx.alias("center_x"),
                          cy.alias("center_y"))

    centres = [(r.x, r.y) for r in first]
    previous: list[tuple[float, float]] | None = None
    ex, ey = F.col("x").cast(EXACT), F.col("y").cast(EXACT)
    while True:
        assign = nearest(centres, F.col("x"), F.col("y"))
        before = nearest(previous, F.col("x"), F.col("y")) if previous else F.lit(-1)
        labelled = pts.select(assign.alias("c"), (assign != before).alias("moved"),
                              ex.alias("ex"), ey.alias("ey"))
        # One global aggregation: per centre the exact sums and the count, plus the
        # number of points that changed centre.  Partial sums are combined per
        # task, so only one small row per task travels.
        sums = []
        for j in range(k):
            mine = F.col("c") == j
            sums += [F.sum(F.when(mine, F.col("ex"))).alias(f"sx{j}"),
                     F.sum(F.when(mine, F.col("ey"))).alias(f"sy{j}"),
                     F.count(F.when(mine, 1)).alias(f"n{j}")]
        stats = labelled.agg(*sums, F.count(F.when(F.col("moved"), 1)).alias("moved")).first()
        new_centres = list(centres)
        for j in range(k):
            n = stats[f"n{j}"]
            if n:
                new_centres[j] = (float(Decimal(stats[f"sx{j}"]) / n),
                                  float(Decimal(stats[f"sy{j}"]) / n))
        if stats["moved"] == 0:
            final = nearest(centres, F.col("x"), F.col("y"))
            cx = F.element_at(F.array(*[F.lit(c[0]) for c in new_centres]), final + 1)
            cy = F.element_at(F.array(*[F.lit(c[1]) for c in new_centres]), final + 1)
            return pts.select(key, final.cast("int").alias("cluster"), cx.alias("center_x"),
                              cy.alias("center_y"))
        previous, centres = centres, new_centres

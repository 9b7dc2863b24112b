"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import WORD, documents, small, stage

# No document and no source is taken more often than this.
MOST_COPIES = 3
# Steps in which a source's documents are ranked for a further copy.
STEPS = 4096


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words) and ``draw``, a fixed random number, of every row."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("draw"))


def source_targets(rows: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: what the mix takes from each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn.  A
    target stops at MOST_COPIES times its source; what this leaves is shared among
    the others by weight.  That is one level of words per weight, found from the
    sources in the order in which they reach their limit.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limit = F.col("source_size") * MOST_COPIES
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighted.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.when(
        F.col("source_size") == 0, 0.0).otherwise(F.least(limit.cast("double"), F.col("weight") * common)).alias("target"))


def join_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``sources`` for their source, null included."""
    other = sources.withColumnRenamed("source", "source__")
    return rows.join(other, F.col("source").eqNullSafe(F.col("source__")), how).drop("source__")


def rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.lit(50.0), tilt * size)))


def solve_tilts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``tilt``: a document of ``size`` words is wanted exp(tilt * size) times.

    Of all rates that give each source its target, these are nearest to one copy
    of every document in relative entropy.  The tilts maximise the concave dual;
    each Newton step is one aggregation over the sizes of all documents, kept
    inside a bracket that every step narrows.
    """
    counts = stage(rows.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mixture-sizes")
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - 1e-12)
    ratio = F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.greatest("source_size", F.lit(1)))
    state = stage(targets.select(
        "source", "source_size", "target", F.when(full, 50.0).otherwise(0.0).alias("tilt"), F.least(ratio, F.lit(0.0)).alias("low"),
        F.when(ratio > 0, F.log(F.lit(float(MOST_COPIES)))).otherwise(0.0).alias("high"), full.alias("done")),
        "mixture-tilts")
    while not state.filter("not done").isEmpty():
        taken = F.col("n") * F.col("size") * rate(F.col("tilt"), F.col("size"))
        slope = F.when(F.col("tilt") * F.col("size") < F.log(F.lit(float(MOST_COPIES))), taken * F.col("size")).otherwise(0.0)
        open_ = state.filter("not done").select("source", "tilt")
        sums = (join_source(counts, open_).select("source", taken.alias("taken"), slope.alias("slope"))
                .groupBy("source").agg(F.sum("taken").alias("taken"), F.sum("slope").alias("slope")))
        gap = F.col("taken") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        near = (F.abs(gap) <= F.greatest(F.lit(0.5), 1e-9 * F.col("target"))) | (high - low <= 1e-15 * F.abs(high + low))
        done = F.col("done") | F.coalesce(near, F.lit(True))
        state = stage(
            join_source(state, sums, "left").select(
                "source", "source_size", "target",
                F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton)
                .otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), done.alias("done")), "mixture-tilts")
    return state.select("source", "source_size", "target", "tilt")


def copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copies``, how often the mix takes each document, and its source's size and target.

    Rates are rounded down; the words that a source then lacks come from further
    copies, first of the documents whose fixed draw lies farthest below what
    rounding took from them.  A last document is chosen by its size to close the
    gap.  Empty documents are taken once.  The result is the same on every run.
    """
    tilts = solve_tilts(rows, source_targets(rows))
    wanted = join_source(rows, tilts).select(
        "doc_id", "source", "size", "draw", "source_size", "target", rate(F.col("tilt"), F.col("size")).alias("rate"))
    uniform = F.pmod(F.xxhash64("draw"), F.lit(1 << 30)) / float(1 << 30)
    whole = F.floor("rate")
    ranked = stage(wanted.select(
        "doc_id", "source", "size", "draw", "source_size", "target", whole.alias("whole"),
        F.when((F.col("rate") < MOST_COPIES) & (F.col("size") > 0),
               F.floor((uniform - F.col("rate") + whole + 1) * (STEPS / 2))).alias("step")), "mixture-ranked")
    base = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("lack"))
    steps = ranked.filter("step is not null").groupBy("source", "step").agg(F.sum("size").alias("size"))
    sums = steps.withColumn("sum", F.sum("size").over(Window.partitionBy("source").orderBy("step")))
    cuts = stage(join_source(base, sums.select("source", "step", "sum"), "left").groupBy("source", "lack").agg(
        F.max(F.when(F.col("sum") <= F.col("lack"), F.struct("step", "sum"))).alias("cut"))
        .select("source", F.coalesce("cut.step", F.lit(-1)).alias("cut"),
                (F.col("lack") - F.coalesce("cut.sum", F.lit(0))).alias("gap")), "mixture-cuts")
    left = join_source(ranked, cuts).filter("step > cut").select(
        "source", F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw").alias("fit"), "gap")
    last = left.groupBy("source").agg(F.min("fit").alias("fit"), F.first("gap").alias("gap")).filter("fit.off < gap")
    ends = stage(join_source(cuts.select("source", "cut"), last, "left").select(
        "source", "cut", F.col("fit.draw").alias("last")), "mixture-ends")
    more = F.coalesce((F.col("step") <= F.col("cut")) | (F.col("draw") == F.col("last")) & F.col("step").isNotNull(), F.lit(False))
    return join_source(ranked, ends).select(
        "doc_id", "source", "size", "draw", "source_size", "target",
        (F.col("whole") + more.cast("int")).cast("long").alias("copies"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, its columns unchanged."""
    taken = stage(copies(stage(sized(docs), "mixture-rows")).filter("copies > 0")
                  .select(F.col("draw").alias("draw__"), F.col("copies").alias("copies__")).distinct(), "mixture-taken")
    own = [docs[f"`{c}`"] for c in docs.columns]
    return (docs.join(small(taken), F.xxhash64(docs["doc_id"], docs["text"]) == F.col("draw__"))
            .select(*own, F.explode(F.sequence(F.lit(1).cast("long"), "copies__")).alias("copy__")).drop("copy__"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 1, 2, 3 in turn."""
    return copies(stage(sized(documents(spark, sf_dir)), "mixture-rows")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")

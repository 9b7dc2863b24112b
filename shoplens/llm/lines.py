"""Fuzzy line deduplication: of all lines that are nearly the same, one stays."""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import WORD, connected_groups, documents, small, stage

# Shorter lines have too few shingles to be compared; they repeat another only if they are equal.
MIN_CHARS = 20
SHINGLE = 10
SIMILARITY = 0.8
# Bands of a line's signature, and the minima that make one.
BANDS, BAND = 7, 3
# The shingles of a line are marked in MARKS columns of 64 bits.
MARKS = 32
# Leaders of a band with which its lines are compared in one turn, and the turns.
LEADERS, TURNS = 4, 2
# A band with more lines than this is compared in slices.
SLICE = 4096


def once(value: Column, how: Callable[[Column], Column]) -> Column:
    """``how(value)``, with the value computed once per row, however often functions of elements read it."""
    return F.transform(F.array(value), how)[0]


def runs(line: Column, coding: str, width: int, hashed: Callable[[Column], Column]) -> Column:
    """The hashes of all runs of SHINGLE units of a line, in a ``coding`` that has ``width`` bytes to a unit.

    MIN_CHARS ensures that there are some.
    """
    return once(F.encode(line, coding), lambda units: F.transform(
        F.sequence(F.lit(0), (F.length(units) / width).cast("int") - SHINGLE),
        lambda i: hashed(F.substring(units, width * i + 1, F.lit(width * SHINGLE)))))


def shingles(line: Column) -> Column:
    """The distinct hashes of all runs of SHINGLE characters of a line."""
    return F.array_distinct(runs(line, "UTF-32", 4, F.xxhash64))


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``pos``, ``line`` and its hash ``id`` for each line with a word."""
    return (docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .filter(F.col("line").rlike(WORD)).withColumn("id", F.xxhash64("line")))


def banded(lines: DataFrame) -> DataFrame:
    """``id`` and ``band``: the bands of the MinHash signature of each different line.

    Each run of SHINGLE UTF-16 units has one hash.  Of its copies with some bits
    flipped, always the same ones, the least is a minimum of the signature: each
    flip orders all hashes anew.
    """
    flips = [crc32(bytes([k])) - (1 << 31) for k in range(BANDS * BAND)]
    signed = lines.select("id", runs(F.col("line"), "UTF-16BE", 2, F.hash).alias("hashes")).select(
        "id", *(F.array_min(F.transform("hashes", F.lit(flip).bitwiseXOR)).alias(f"m{k}") for k, flip in enumerate(flips)))
    bands = signed.select("id", *(
        F.xxhash64(F.lit(k), *(f"m{BAND * k + i}" for i in range(BAND))).alias(f"b{k}") for k in range(BANDS)))
    return bands.dropDuplicates(["id"]).select("id", F.explode(F.array(*(f"b{k}" for k in range(BANDS)))).alias("band"))


def agreeing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``id``, ``first``) of lines in ``texts`` that have a Jaccard similarity of at least SIMILARITY.

    The verdict is written as a column: as a filter, the sets would be built several times.
    """
    side = lambda key, name: texts.select(F.col("id").alias(key), F.col("line").alias(name))
    common, union = F.col("common"), F.col("both") - F.col("common")
    return stage(pairs.join(side("id", "a"), "id").join(side("first", "b"), "first")
                 .select("id", "first", shingles(F.col("a")).alias("a"), shingles(F.col("b")).alias("b"))
                 .select("id", "first", F.size(F.array_intersect("a", "b")).alias("common"),
                         (F.size("a") + F.size("b")).alias("both"))
                 .select("id", "first", (common >= SIMILARITY * union).alias("agree")), "lines-near").filter("agree").drop("agree")


def marked(texts: DataFrame) -> DataFrame:
    """``id``, the number ``n`` of shingles of each line, and its marks ``m0``, ``m1``, ...

    Each shingle flips one mark, chosen by its hash.  Shingles that two lines share flip
    the same marks, so however long the lines, these differ only by what they don't share.
    """
    flipped = (texts.repartition("id").select("id", F.explode(shingles(F.col("line"))).alias("hash"))
               .groupBy("id", F.shiftright("hash", 6).bitwiseAND(F.lit(MARKS - 1)).alias("at"))
               .agg(F.count("*").alias("n"), F.bit_xor(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("marks")))
    return flipped.groupBy("id").agg(F.sum("n").alias("n"), *(
        F.bit_xor(F.when(F.col("at") == k, F.col("marks")).otherwise(F.lit(0))).alias(f"m{k}") for k in range(MARKS)))


def marks_apart(count: int = MARKS) -> Column:
    """How many marks in ``count`` columns of the lines ``a`` and ``b`` differ, each by a shingle that only one has."""
    return sum((F.bit_count(F.col(f"a.m{k}").bitwiseXOR(F.col(f"b.m{k}"))) for k in range(1, count)),
               F.bit_count(F.col("a.m0").bitwiseXOR(F.col("b.m0"))))


def maybe_near() -> Column:
    """Whether the lines ``a`` and ``b``, of different ``root``, may be near by their marks.

    Most pairs have too many marks apart for that, often in a quarter of the columns
    already, so they are ruled out inside the join, before anything is written.
    """
    most = (1 - SIMILARITY) * (F.col("a.n") + F.col("b.n")) + 1e-6
    return ((F.col("a.root") != F.col("b.root")) & ((1 + SIMILARITY) * marks_apart(MARKS // 4) <= most)
            & ((1 + SIMILARITY) * marks_apart() <= most))


def led_pairs(members: DataFrame, turn: int) -> DataFrame:
    """For each of ``members`` the likeliest pair (``id``, ``first``) with one of the leaders of its bands.

    A band has up to LEADERS of them, others in each ``turn``.
    """
    order = F.struct(F.xxhash64("id", F.lit(turn)).alias("h"), *(c for c in members.columns if c != "band"))
    leaders = (members.groupBy("band", F.pmod(F.xxhash64("id", F.lit(-1 - turn)), F.lit(LEADERS)).alias("slot"))
               .agg(F.min(order).alias("one")).select("band", "one.*"))
    a, b = members.alias("a"), leaders.alias("b")
    found = a.join(b, (F.col("a.band") == F.col("b.band")) & maybe_near()).select(
        F.col("a.id").alias("id"), F.struct((marks_apart() / (F.col("a.n") + F.col("b.n"))).alias("apart"), F.col("b.id").alias("first")).alias("pair"))
    return found.groupBy("id").agg(F.min("pair")["first"].alias("first")).select(
        F.least("id", "first").alias("id"), F.greatest("id", "first").alias("first")).distinct()


def near_pairs(members: DataFrame) -> DataFrame:
    """The pairs (``id``, ``first``) of ``members`` with one ``band`` and different ``root`` that may be near.

    The ``size`` of a band says into how many slices it is dealt.
    """
    slices = F.ceil(F.col("size") / SLICE)
    dealt = members.withColumn("slice", F.pmod(F.xxhash64("id"), slices))
    a = dealt.alias("a")
    b = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slice")))).alias("b")
    return (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.slice") == F.col("b.other"))
                   & ((F.col("a.slice") < F.col("b.slice")) | (F.col("a.id") < F.col("b.id"))) & maybe_near())
            .select(F.least("a.id", "b.id").alias("id"), F.greatest("a.id", "b.id").alias("first")).distinct())


def near_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) that connect lines with a Jaccard similarity of at least SIMILARITY.

    Lines that share a band are candidates.  In each of TURNS, every line is compared
    with the likeliest leader of its bands that it isn't connected to yet; this
    connects a large group with about as many comparisons as it has lines.  Where it
    leaves a band with lines that aren't connected, all pairs of such lines are
    compared, first by their marks and then, if these allow it, by their shingles.
    """
    bands = stage(banded(lines), "lines-signed")
    shared = stage(bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .filter("first <> last").select("band"), "lines-bands")
    members = stage(bands.join(small(shared), "band"), "lines-members")
    ids = stage(members.select("id").distinct(), "lines-ids")
    texts = stage(lines.join(small(ids), "id", "left_semi").select("id", "line").dropDuplicates(["id"]), "lines-texts")
    marks = stage(marked(texts), "lines-marks")
    open_, links = members.withColumn("root", F.col("id")), None
    for turn in range(TURNS):
        found = agreeing(stage(led_pairs(open_.join(marks, "id"), turn), "lines-led"), texts)
        links = links.union(found) if links else found
        roots = connected_groups(links.toDF("a", "b"), "lines-led").withColumnRenamed("node", "id")
        rooted = members.join(small(roots), "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
        apart = stage(rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
                      .filter("least <> most").select("band", "size"), "lines-apart")
        open_ = stage(rooted.join(small(apart), "band"), "lines-open")
    pairs = stage(near_pairs(open_.join(marks, "id")), "lines-pairs")
    return links.union(agreeing(pairs, texts)).toDF("a", "b")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with, of each group of nearly equal lines, only the first by ``doc_id`` and position.

    Adds ``n_removed__``, the number of lines taken out.  Lines under MIN_CHARS
    characters go only if they equal another; lines without a word stay, as do null
    and empty texts.  Rows that repeat both doc_id and
    text count as one document and lose the same lines.  Other columns are kept
    as they are.
    """
    lines = text_lines(docs)
    places = stage(lines.drop("line"), "lines-places")
    links = near_lines(lines.filter(F.length("line") >= MIN_CHARS))
    roots = connected_groups(links, "lines").withColumnRenamed("node", "id")
    rooted = (places.join(small(roots), "id", "left")
              .select("doc_id", "row", "pos", F.coalesce("root", "id").alias("root")))
    place = F.struct("doc_id", "row", "pos")
    groups = stage(rooted.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "lines-groups")
    dropped = stage(rooted.join(small(groups), "root").filter(~place.eqNullSafe(F.col("first")))
                    .groupBy("doc_id", "row").agg(F.collect_set("pos").alias("dropped__")), "lines-dropped")
    dropped = small(dropped.select(F.col("doc_id").alias("doc_id__"), F.col("row").alias("row__"), "dropped__"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped__", i))
    own = [docs[f"`{c}`"] if c != "text" else
           F.when(F.col("dropped__").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text")
           for c in docs.columns]
    return (docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("doc_id__"))
                      & (F.xxhash64(docs["text"]) == F.col("row__")), "left")
            .select(*own, F.coalesce(F.size("dropped__"), F.lit(0)).cast("long").alias("n_removed__")))


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier one, and how many were removed."""
    return drop_repeated_lines(documents(spark, sf_dir).select("doc_id", "text")).withColumnRenamed(
        "n_removed__", "n_removed")

"""Removal of long repeated substrings by comparing fingerprints over growing lengths."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shoplens.llm.common import documents, small, stage

# Length in bytes of the strings that may occur only once.
LENGTH = 200
# Each string takes as its anchor the position of the least hash among its first
# REACH; these hashes cover GRAM bytes each.
REACH, GRAM = 150, 16
# Strings that are examined together after the first round.
BLOCK = 16
CHUNK = 1 << 20
# Units up to this many are sent to all executors instead of moving texts to them.
BROADCAST_UNITS = 3_000_000

UNIT = "doc_id long, row long, first int, last int, anchor int, common long, whole long, asked boolean"


def anchored_runs(text: bytes) -> np.ndarray:
    """Runs of neighbouring LENGTH-byte strings with one anchor: rows (first start, last start, anchor).

    The anchor depends on the string alone, so equal strings have theirs at the
    same place.  Of equal hashes the leftmost counts.
    """
    runs = []
    for at in range(0, len(text) - LENGTH + 1, CHUNK - LENGTH):
        part = text[at:at + CHUNK - 1]
        words = [np.ndarray(len(part) - GRAM + 1, "<u8", part, k, (1,)) for k in (0, 8)]
        least = words[0] * np.uint64(0x9E3779B97F4A7C15) + words[1] * np.uint64(0xC2B2AE3D27D4EB4F)
        least ^= least >> np.uint64(29)
        least *= np.uint64(0xBF58476D1CE4E5B9)
        least = least & np.uint64(~(CHUNK - 1) & (2**64 - 1)) | np.arange(len(least), dtype=np.uint64)
        span = 1
        while span < REACH:
            step = min(span, REACH - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least[:len(part) - LENGTH + 1] & np.uint64(CHUNK - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        last = np.append(first[1:], len(anchor)) - 1
        runs.append(np.stack((first, last, anchor[first])) + at)
    return np.concatenate(runs, axis=1).T if runs else np.empty((0, 3), np.int64)


def digest(text: bytes, start: int, end: int, seed: int = 0) -> int:
    return xxh3_64_intdigest(text[start:end], seed)


def whole_text(text: bytes, _: list) -> Iterator[tuple]:
    """Round one: runs, compared by what follows the anchor in all of their strings."""
    for first, last, anchor in anchored_runs(text).tolist():
        yield (first, last, anchor, digest(text, anchor, anchor + LENGTH - REACH + 1),
               digest(text, first, last + LENGTH, 1), True)


def blocks(text: bytes, units: list) -> Iterator[tuple]:
    """Round two: blocks of strings at fixed distances from the anchor, compared by what all have in common."""
    for unit in units:
        anchor = unit["anchor"]
        for k in range((anchor - unit["last"]) // BLOCK, (anchor - unit["first"]) // BLOCK + 1):
            end = anchor - k * BLOCK
            first, last = max(0, end - BLOCK + 1), min(end, len(text) - LENGTH)
            yield (first, last, anchor, digest(text, end, end - BLOCK + 1 + LENGTH),
                   digest(text, first, last + LENGTH, 1), unit["asked"])


def single_strings(text: bytes, units: list) -> Iterator[tuple]:
    """Round three: each string by itself."""
    for unit in units:
        for at in range(unit["first"], unit["last"] + 1):
            yield at, at, at, digest(text, at, at + LENGTH), digest(text, at, at + LENGTH, 1), unit["asked"]


def cut(docs: DataFrame, how: Callable[[bytes, list], Iterator[tuple]]) -> DataFrame:
    """The units that ``how`` makes of each row of ``docs`` (``doc_id``, ``row``, ``text``, ``units``)."""
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_())
    names = [field.split()[0] for field in UNIT.split(", ")]
    signed = lambda x: x - (1 << 64) if x >> 63 else x

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text, units in zip(*batch.columns, strict=True):
                found = [(*u[:3], signed(u[3]), signed(u[4]), u[5])
                         for u in how((text.as_py() or "").encode("utf-8", "surrogatepass"), units.as_py())]
                if found:
                    ids = [pa.array([x.as_py()] * len(found), pa.int64()) for x in (doc_id, row)]
                    yield pa.RecordBatch.from_arrays(
                        [*ids, *(pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True))], names)

    return docs.select("doc_id", "row", "text", "units").mapInArrow(run, UNIT)


def with_lists(docs: DataFrame, units: DataFrame, how: str) -> DataFrame:
    """``docs`` (``doc_id``, ``row``, ``text``) with the list of their ``units``."""
    lists = units.groupBy(F.col("doc_id").alias("id"), F.col("row").alias("r")).agg(
        F.collect_list(F.struct("first", "last", "anchor", "asked")).alias("units"))
    if units.count() <= BROADCAST_UNITS:
        lists = F.broadcast(lists)
    return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("r")), how)


def judge(units: DataFrame, rows_apart: bool) -> tuple[DataFrame, DataFrame]:
    """Units whose common part occurs several times, and the different strings among them.

    The latter (``common``, ``whole``) have ``one`` unit as an example, ``asked``, and
    ``twice``: whether the whole string starts at several places.  One place may come
    up for two anchors, so places are told apart by their values; in the first
    round, where this can't be, by number, which also tells apart repeated rows.
    """
    place = F.xxhash64("doc_id", "row", "first")
    shared = stage(units.groupBy("common").agg(F.count("*").alias("n")).filter("n > 1").select("common"),
                   "substrings-shared")
    live = stage(units.join(small(shared), "common"), "substrings-live")
    twice = F.count("*") > 1 if rows_apart else F.min(place) != F.max(place)
    kinds = live.groupBy("common", "whole").agg(
        F.min(F.struct("doc_id", "row", "first", "last", "anchor")).alias("one"),
        twice.alias("twice"), F.max("asked").alias("asked"))
    return live, stage(kinds, "substrings-kinds")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs (``doc_id``, ``row``, ``first``, ``last``) of starts of LENGTH-byte strings that occur elsewhere.

    Positions are compared by fingerprints of the text that follows them, over lengths
    that grow from round to round until LENGTH; those with a unique one leave.  As equal strings
    have their anchors at the same place, the first round needs anchors alone.
    """
    found = []
    units = stage(cut(docs.withColumn("units", F.array().cast("array<int>")), whole_text), "substrings-runs")
    for finer in (blocks, single_strings, None):
        live, kinds = judge(units, finer is blocks)
        whole = kinds.filter("twice").select("common", "whole")
        found.append(live.filter("asked").join(small(whole), ["common", "whole"]).select("doc_id", "row", "first", "last"))
        if finer is None:
            return reduce(DataFrame.union, found)
        open_ = kinds.filter("asked and not twice").select("common").distinct()
        left = stage(kinds.join(open_, "common").select("one.*", F.expr("asked and not twice").alias("asked")),
                     "substrings-open")
        units = stage(cut(with_lists(docs, left, "inner"), finer), "substrings-units")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text once every repeated string of LENGTH bytes is taken out.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the remaining bytes.  A
    string is repeated when it also starts anywhere else, in the same text or
    another; repeated rows therefore lose all of a long text.  Null and short texts
    lose nothing.
    """
    keyed = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("row"), "text")
    spans = stage(repeated_strings(keyed).withColumns({"anchor": F.lit(0), "asked": F.lit(True)}), "substrings-found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, units in zip(batch.column(1), batch.column(2), strict=True):
                text = (value.as_py() or "").encode("utf-8", "surrogatepass")
                kept, at, spans = [], 0, 0
                for first, last in sorted((u["first"], u["last"]) for u in units.as_py() or ()):
                    if first > at or not spans:
                        kept.append(text[at:first])
                        spans += 1
                    at = max(at, last + LENGTH)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return with_lists(keyed, spans, "left").select("doc_id", "text", "units").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from all documents every 200-byte string that occurs more than once."""
    return remove_repeats(documents(spark, sf_dir)).drop("kept")

"""SimHash near-duplicate groups, exact within the chosen bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import connected_groups, documents, small, stage

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
# Fingerprints compared at once as one square of pairs.
TILE = 1024
# A block of more fingerprints than this is dealt to several tasks.
UNIT = 16_384


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text``: bit by bit, what over half of its shingles' hashes have."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``row`` (a hash of the text) and ``fp`` (the fingerprint, signed) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                             ["doc_id", "row", "fp"])

    return docs.select("doc_id", F.xxhash64("text").alias("row"), "text").mapInArrow(
        run, "doc_id long, row long, fp long")


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a``-``b`` connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def tile_links(prints: np.ndarray, bits: int) -> np.ndarray:
    """Labels of the groups among ``prints``, found tile by tile.

    Sorted by population count, two tiles can only hold a pair within ``bits``
    when their counts come that near; other tile pairs are skipped.
    """
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    label = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if counts[j] - counts[min(i + TILE, len(prints)) - 1] > bits:
                break
            near = np.bitwise_count(prints[i:i + TILE, None] ^ prints[None, j:j + TILE]) <= bits
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            apart = label[a] != label[b]
            if apart.any():
                label = forest(len(prints), np.concatenate((np.arange(len(prints)), a[apart])),
                               np.concatenate((label, b[apart])))
    out = np.empty_like(order)
    out[order] = order[label]
    return out


def block_links(bits: int):
    """A map over rows (unit, fp) sorted by unit; gives links that connect each unit's groups."""
    def links(unit: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        start = np.concatenate(([True], unit[1:] != unit[:-1]))
        first = np.flatnonzero(start)
        sizes = np.diff(np.append(first, len(unit)))
        found_a, found_b = [], []
        small = np.repeat(np.where(sizes <= 64, sizes, 0), sizes)
        rank = np.arange(len(unit)) - np.repeat(first, sizes)
        for step in range(1, int(small.max(initial=0))):
            a = np.flatnonzero(rank + step < small)
            a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= bits]
            found_a.append(a)
            found_b.append(a + step)
        for at, size in zip(first[sizes > 64], sizes[sizes > 64], strict=True):
            found_a.append(np.arange(at, at + size))
            found_b.append(at + tile_links(prints[at:at + size], bits))
        none = np.empty(0, np.int64)
        label = forest(len(unit), np.concatenate([none, *found_a]), np.concatenate([none, *found_b]))
        moved = np.flatnonzero(label != np.arange(len(unit)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[moved].view(np.int64)), pa.array(prints[label[moved]].view(np.int64))],
            ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            unit = np.concatenate((unit, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            if len(unit) and unit[0] != unit[-1]:
                whole = np.searchsorted(unit, unit[-1])
                yield links(unit[:whole], prints[:whole])
                unit, prints = unit[whole:], prints[whole:]
        if len(unit):
            yield links(unit, prints)

    return run


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within ``bits`` differing bits of each other.

    The 64 bits are cut into ``bits`` + 2 parts.  Two fingerprints within the
    distance agree in at least two whole parts, so comparing, for each choice of
    two parts, the fingerprints that agree there finds every pair.  Blocks too
    large for one task are dealt out as pairs of slices.
    """
    edges = [round(64 * i / (bits + 2)) for i in range(bits + 3)]
    masks = [sum(1 << k for k in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed(masks[p] | masks[q]))))
            for i, (p, q) in enumerate(combinations(range(len(masks)), 2))]
    blocks = prints.select("fp", F.explode(F.array(*keys)).alias("block"))
    counted = stage(blocks.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1"), "simhash-blocks")
    slices = F.ceil(F.col("n") / UNIT)
    own = F.pmod(F.xxhash64("fp", F.lit(1)), slices)
    other = F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    units = (blocks.join(counted, "block").select("block", "fp", own.alias("own"), other.alias("other"))
             .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "fp"))
    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(block_links(bits), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Near-duplicate groups of ``docs`` (``doc_id``, ``text``).

    One row per input row: ``doc_id``, ``row`` (a hash of the text), ``fp``, ``root``
    (a name of the group) and ``component_id``, the smallest doc_id reachable over
    fingerprints at most ``bits`` bits apart.  A null or
    blank text has fingerprint zero and links like any other; a null doc_id gets
    its group's smallest id, null only when the group has no other.  Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    marked = stage(with_fingerprints(docs, shingle), "simhash-docs")
    distinct = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    roots = connected_groups(near_links(distinct.select("fp"), bits), "simhash")
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stage(rooted.join(least, "root").select("fp", "root", "component_id"), "simhash-groups")
    return marked.join(groups, "fp").select("doc_id", "row", "fp", "root", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their near-duplicate group, one of each group.

    Columns stay as they are.  A null doc_id counts as smallest.
    """
    groups = simhash_groups(docs)
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("first")).select(
        F.col("first.doc_id").alias("doc_id__"), F.col("first.row").alias("row__"))
    kept = docs.join(small(stage(first, "simhash-kept")), docs["doc_id"].eqNullSafe(F.col("doc_id__"))
                     & (F.xxhash64(docs["text"]) == F.col("row__")), "left_semi")
    repeated = groups.groupBy("doc_id", "row").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return simhash_groups(documents(spark, sf_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

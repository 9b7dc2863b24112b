"""Exact search for the vectors with the greatest inner products, over a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import stage
from shoplens.llm.vectors import check_products, complete_vectors, whole_numbers

# Entries are measured in steps of 1 / SCALE.
SCALE = 1024
# Vectors in one block of the index, queries that a task holds against it, and
# the leading bits of an entry that the index keeps as slices.
BLOCK, PART, BITS = 8192, 4096, 7
MAX_TASKS = 10_000

INDEX = "block long, ids binary, entries binary, shift int, slices binary"


def packed(flags: np.ndarray) -> np.ndarray:
    """The last axis, of booleans, as bits of 64-bit words."""
    short = -flags.shape[-1] % 64
    flags = np.concatenate((flags, np.zeros((*flags.shape[:-1], short), bool)), axis=-1)
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def index_block(bits: int):
    """A function that makes the rows of a block its entry in the index.

    That holds the vectors' entries and, for each dimension, slices of their ``bits``
    leading bits.  Entries count from the least of their dimension in steps of
    2 ** ``shift``.
    """
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        x = whole_numbers(rows["embedding"], SCALE)
        steps = x - x.min(0)
        shift = max(0, int(steps.max()).bit_length() - bits)
        steps = (steps >> shift).T
        slices = packed((steps[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(bool))
        return pa.table({"block": [key[0].as_py()], "ids": [rows["vec_id"].to_numpy().tobytes()], "entries": [x.tobytes()],
                         "shift": pa.array([shift], pa.int32()), "slices": [slices.tobytes()]})

    return run


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The slices, least bit first, of each row's sum of entries times ``weights``.

    ``slices`` (dimension, bit, word) holds the entries.  A weight's bit adds a
    dimension's slices, moved up by its place; slices of one place are added
    three at a time, giving one sum and one carry to the next place.
    """
    width = slices.shape[2]
    top = int(weights.max(initial=0)).bit_length()
    set_bits = [slices[(weights >> b & 1).astype(bool)] for b in range(top)]
    result, carries = [], np.empty((0, width), np.uint64)
    place = 0
    while place < top + slices.shape[1] or len(carries):
        column = np.concatenate([carries, *(set_bits[b][:, place - b] for b in range(top) if 0 <= place - b < slices.shape[1])])
        carried = []
        while len(column) > 1:
            third = len(column) // 3
            if third:
                a, b, c = column[:third], column[third:2 * third], column[2 * third:3 * third]
                either = a ^ b
                carried.append(a & b | c & either)
                column = np.concatenate((either ^ c, column[3 * third:]))
            else:
                carried.append(column[:1] & column[1:])
                column = column[:1] ^ column[1:]
        result.append(column[0] if len(column) else np.zeros(width, np.uint64))
        carries = np.concatenate([np.empty((0, width), np.uint64), *carried])
        place += 1
    return result


def kth_greatest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The ``k``-th greatest sum among ``rows``, which has a bit set for at least ``k`` rows."""
    found = 0
    for place in range(len(total) - 1, -1, -1):
        ones = rows & total[place]
        n = int(np.bitwise_count(ones).sum())
        if n >= k:
            rows, found = ones, found | 1 << place
        else:
            rows, k = rows & ~total[place], k - n
    return found


def at_least(total: list[np.ndarray], rows: np.ndarray, least: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``least`` or more."""
    above = np.zeros_like(rows)
    for place in range(len(total) - 1, -1, -1):
        if least >> place & 1:
            rows = rows & total[place]
        else:
            above |= rows & total[place]
            rows = rows & ~total[place]
    return above | rows


def best_in_block(query: np.ndarray, own: int, k: int, ids: np.ndarray, entries: np.ndarray, shift: int,
                  slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` best rows for a query, whose ``own`` id is left out.

    Sums over the slices are right up to what the entries lose by ``shift``, which
    bounds how far below the ``k``-th sum a row may lie and still be among the best;
    the rows above that line are scored exactly.
    """
    others = ids != own
    rows = packed(others)
    if others.sum() > k:
        weights = np.abs(query)
        # A negative weight counts the complement of its entries.
        turned = slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
        total = weighted_sum(turned, weights)
        lost = int(weights.sum()) * ((1 << shift) - 1) >> shift
        rows = at_least(total, rows, max(0, kth_greatest(total, rows, k) - lost))
    near = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
    scores = entries[near] @ query
    best = np.lexsort((ids[near], -scores))[:k]
    return ids[near][best], scores[best]


def search(k: int):
    """A function of a part of the queries and a block of the index, giving the block's best rows per query."""
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 4]
        if queries.num_rows and index.num_rows:
            block = index.to_pylist()[0]
            ids = np.frombuffer(block["ids"], np.int64)
            entries = np.frombuffer(block["entries"], np.int64).reshape(len(ids), -1)
            slices = np.frombuffer(block["slices"], np.uint64).reshape(entries.shape[1], -1, -(-len(ids) // 64))
            x = whole_numbers(queries["embedding"], SCALE)
            check_products(float(np.abs(x).max()) * float(np.abs(entries).max()), x.shape[1])
            for row, own, query in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), x, strict=True):
                near, scores = best_in_block(query, own, k, ids, entries, block["shift"], slices)
                found.append((np.full(len(near), row), np.full(len(near), own), near, scores))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["row", "query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK, part: int = PART,
            bits: int = BITS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product with each of ``queries``.

    Both have ``vec_id`` and ``embedding``; incomplete vectors and rows without a
    vec_id take no part.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``,
    the product of the entries as whole numbers; of equal scores the smaller vec_id
    comes first.  Rows with the query's own vec_id are no candidates.  Of queries
    that repeat a vec_id each gets its own result.  An empty table gives an
    empty result.

    Every ``part`` queries meet every ``block`` rows of the index in a task of their
    own, which hands on ``k`` rows per query; ``bits`` is the number of slices.
    """
    numbered = lambda table, name: stage(
        table.filter("vec_id is not null").withColumn("row", F.monotonically_increasing_id()), name)
    vectors, queries = numbered(vectors, "topk-vectors"), numbered(queries, "topk-queries")
    blocks, parts = -(-vectors.count() // block), -(-queries.count() // part)
    tasks = min(max(1, blocks * parts), MAX_TASKS)
    dealt = lambda table, n, name: table.withColumn(name, F.col("row") % max(1, n))
    spread = lambda table, n, name: table.withColumn(
        name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, n) - 1).cast("long"))))
    index = stage(dealt(vectors, blocks, "block").repartition(min(max(1, blocks), MAX_TASKS), "block")
                  .groupBy("block").applyInArrow(index_block(bits), INDEX), "topk-index")
    both = (spread(dealt(queries, parts, "part"), blocks, "block").repartition(tasks, "block", "part").groupBy("block", "part")
            .cogroup(spread(index, parts, "part").repartition(tasks, "block", "part").groupBy("block", "part")))
    found = both.applyInArrow(search(k), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = complete_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))

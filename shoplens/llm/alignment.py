"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import documents, stage
from shoplens.llm.pieces import BYTE_PIECE, SPACE, model_format, parts, read_model

# How byte-level vocabularies split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The commonest pairs, up to so many, are sent to all executors with their counts.
FREQUENT = 1_000_000

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<a:int,b:int,n:int>>")
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


class Tokenizer:
    """A function from texts to their ids, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, pa.array(tokens, pa.large_binary())

    def ids(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self.encode(texts), pa.list_(pa.int32()))


def byte_level(model: bytes) -> Tokenizer:
    """The byte-level BPE tokenizer of a JSON file; special tokens in a text are plain text.

    It must give ids to tokens in the order of their merges, as these tokenizers do.
    """
    spec = json.loads(model)
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("this vocabulary doesn't number its tokens in the order of their merges")
    # A visible character stands for each byte: its own where it has one, else the next from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    coder = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: [coder.encode_ordinary(t) for t in texts], tokens)


def sentence_pieces(model: bytes) -> Tokenizer:
    """The tokenizer of a SentencePiece model, which puts a space before each text itself."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    proto = model_format.ModelProto.FromString(model)
    tokens = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE_PIECE else p.piece.replace(SPACE, " ").encode()
              for p in proto.pieces]
    return Tokenizer(lambda texts: coder.encode([t[1:] for t in texts], num_threads=1), tokens)


def spelled(ids: pa.ListArray, tokens: pa.LargeBinaryArray, texts: list[bytes]) -> list[bool]:
    """Whether the tokens of each text make up the text."""
    taken = tokens.take(ids.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(taken)))[ids.offsets.to_numpy()].tolist()
    joined = memoryview(taken.buffers()[2] or b"").cast("B")
    return [joined[start:end] == text for start, end, text in zip(ends, ends[1:], texts, strict=False)]


class Aligner:
    """Aligns the tokens ``a`` and ``b`` of two tokenizers, many texts at once."""

    def __init__(self, a: Tokenizer, b: Tokenizer) -> None:
        self.a, self.b = a, b
        # Ids in decimal digits, each followed by what may come after it in a list of groups.
        self.labels = pa.array([f"{i}{mark}" for tokens, marks in ((a.tokens, ",|"), (b.tokens, ",;"))
                                for i in range(len(tokens)) for mark in marks], pa.large_string())

    def boundaries(self, a_ids: pa.ListArray, b_ids: pa.ListArray) -> pa.Table:
        """One row per place where a token ends: ``end``, ``text`` and the tokens ``a`` and ``b`` that end there.

        Lengths are added up over all texts; as both sides cover all bytes, the sums
        agree wherever a text ends, and a place is in one text only.
        """
        end = lambda ids, tokens: pc.cumulative_sum(pc.binary_length(tokens.take(ids)))
        a, b = a_ids.flatten(), b_ids.flatten()
        left = pa.table({"end": end(a, self.a.tokens), "a": a, "text": pc.list_parent_indices(a_ids)})
        right = pa.table({"end": end(b, self.b.tokens), "b": b})
        return left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()

    def digests(self, a: pa.Array, b: pa.Array, sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        has_a, has_b = (x.is_valid().to_numpy(zero_copy_only=False) for x in (a, b))
        both = has_a & has_b
        n_a, n_b = np.cumsum(has_a), np.cumsum(has_b)
        group = np.cumsum(both) - both
        # The tokens of b in earlier groups, and those of a up to this one's end, come first.
        place_a = (n_a - 1 + np.append(0, n_b[both])[group])[has_a]
        place_b = (n_b - 1 + n_a[both][group])[has_b]
        order = np.empty(n_a[-1] + n_b[-1], np.int64)
        order[place_a] = 2 * a.drop_null().to_numpy() + both[has_a]
        order[place_b] = 2 * (len(self.a.tokens) + b.drop_null().to_numpy().astype(np.int64)) + both[has_b]
        written = self.labels.take(pa.array(order))
        cuts = np.append(0, np.cumsum(pc.binary_length(written)))[np.append(0, np.cumsum(sizes))].tolist()
        whole = memoryview(written.buffers()[2])
        return [hashlib.sha256(whole[start:end - 1]).hexdigest() for start, end in zip(cuts, cuts[1:], strict=False)]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ALIGNED after doc_id."""
        spaced = [" " + t if t else "" for t in texts]
        encoded = [t.encode("utf-8", "surrogatepass") for t in spaced]
        used = np.array([bool(t) for t in texts], bool)
        ids = [side.ids(spaced) for side in (self.a, self.b)]
        for side, own in zip((self.a, self.b), ids, strict=True):
            used &= np.array(spelled(own, side.tokens, encoded), bool)
        found = np.flatnonzero(used)
        counts = np.zeros((4, len(texts)), np.int64)
        digests, links = np.full(len(texts), "", object), pa.nulls(len(texts), pa.list_(LINK))
        if len(found):
            a_ids, b_ids = (own.filter(pa.array(used)) for own in ids)
            ends = self.boundaries(a_ids, b_ids)
            a, b = ends["a"].combine_chunks(), ends["b"].combine_chunks()
            # A place belongs to the tokens that end there or next, which makes one link of each place.
            linked = pa.table({name: pc.fill_null_backward(ends[name]) for name in ("text", "a", "b")})
            text = linked["text"].to_numpy()
            sizes = [pc.list_value_length(x).to_numpy() for x in (a_ids, b_ids)]
            both = pc.and_(a.is_valid(), b.is_valid()).to_numpy(zero_copy_only=False)
            counts[:, found] = [*sizes, np.bincount(text[both]), np.bincount(text)]
            digests[found] = self.digests(a, b, sizes[0] + sizes[1])
            pairs = (linked.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")])
                     .sort_by("text").combine_chunks())
            starts = np.searchsorted(found[pairs["text"].to_numpy()], np.arange(len(texts) + 1))
            columns = [pairs[c].combine_chunks().cast(pa.int32()) for c in ("a", "b", "count_all")]
            links = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(LINK)))
        return [*map(pa.array, counts), pa.array(digests, pa.string()), links]


def align_documents(docs: DataFrame, a_model: bytes, b_model: bytes) -> DataFrame:
    """ALIGNED: each row's tokens, groups and distinct links, with the number ``n`` of each link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(a_model), sentence_pieces(b_model))
        for batch in parts(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), *aligner.align(batch.column(1).to_pylist())],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def frequent_from(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` rows of ``counts`` reach with their ``count``."""
    sizes = counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(F.count("*").alias("rows")).collect()
    reached, bits = 0, 64
    by_bits = {r["bits"]: r["rows"] for r in sizes}
    while bits and reached + by_bits.get(bits, 0) <= most:
        reached += by_bits.get(bits, 0)
        bits -= 1
    return 1 << bits


def link_totals(links: DataFrame, counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` from ``links`` (``row``, ``a``, ``b``, ``n``) and the pairs' ``counts``.

    Up to ``most`` frequent pairs are joined where the links are; only links of rarer
    pairs, none of which can be hot, are shuffled.
    """
    least = frequent_from(counts, most)
    frequent = F.broadcast(counts.filter(F.col("count") >= least))
    sums = lambda joined: joined.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                                    F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    found = sums(links.join(frequent, ["a", "b"]))
    if least > 1:
        rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.filter(F.col("count") < least), ["a", "b"])
        found = found.union(sums(rare)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found


def tokenizer_links(docs: DataFrame, a_path: str, b_path: str, most: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """How the tokens of a byte-level BPE tokenizer and a SentencePiece model cover ``docs``.

    The first table has a row per row of ``docs`` (``doc_id``, ``text``): the numbers of
    tokens, ``n_a`` and ``n_b``, of groups between places where tokens of both end,
    and of links, pairs of tokens that share bytes; ``groups_sha256``; ``n_best``, the
    links whose pair of ids is the commonest of its b id; and ``count_sum``, the links
    of the whole corpus with the same pair, added up.  The second has each pair
    of ids ``a`` and ``b`` with its ``count`` and whether it is its b id's ``best``.

    Texts start with a space.  Those that are null or empty, or that either
    tokenizer doesn't give back unchanged, have no tokens.
    """
    rows = stage(align_documents(docs, read_model(a_path), read_model(b_path))
                 .withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    links = rows.select("row", F.inline("links"))
    counts = stage(links.groupBy("a", "b").agg(F.sum("n").alias("count"))
                   .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b"))), "alignment-counts")
    totals = link_totals(links, counts, most)
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", number("n_best"), number("count_sum"), "groups_sha256"), counts


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two vocabularies, found in the folder TOKENIZER_DIR, over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return tokenizer_links(documents(spark, sf_dir), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))[0]

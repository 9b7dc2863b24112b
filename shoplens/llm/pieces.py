"""SentencePiece encoding with spans into the original text, and decoding."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from shoplens.llm.common import documents

SPACE = "▁"
BYTE_PIECE = 6
# Chunks whose pieces a worker remembers; others are encoded each time they occur.
REMEMBERED = 100_000
# Text handled at once by a task.
PART_BYTES = 2_000_000


def character_rules(compiled: bytes) -> dict[str, str]:
    """The replacements in a model's compiled character map, by source string.

    The map holds the size of a double-array trie, the trie, and the replacement
    texts, each ended by a zero byte.  The trie is walked breadth first, all
    nodes of a level at once.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4:4 + size], "<u4")
    texts = compiled[4 + size:]
    offset = lambda unit: (unit >> 10) << ((unit & (1 << 9)) >> 6)
    rules = {}
    nodes, prefixes = np.array([offset(units[0])]), [b""]
    letters = np.arange(1, 256, dtype=np.uint32)
    while len(nodes):
        at = nodes[:, None] ^ letters[None, :]
        unit = units[np.minimum(at, len(units) - 1)]
        row, col = np.nonzero((at < len(units)) & ((unit & ((1 << 31) | 0xFF)) == letters))
        prefixes = [prefixes[r] + bytes([c + 1]) for r, c in zip(row.tolist(), col.tolist(), strict=True)]
        unit, at = unit[row, col], at[row, col]
        nodes = at ^ offset(unit)
        for prefix, leaf in zip(prefixes, np.where(unit & 256, nodes, 0).tolist(), strict=True):
            if leaf:
                start = int(units[leaf] & 0x7FFFFFFF)
                rules[prefix.decode("utf-8", "replace")] = texts[start:texts.index(b"\0", start)].decode()
    return rules


class PieceCoder:
    """Encodes and decodes with one model, the text's normalisation done here so as to keep positions."""

    def __init__(self, model: bytes) -> None:
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.rules = character_rules(spec.precompiled_charsmap)
        self.rule = re.compile("|".join(map(re.escape, sorted(self.rules, key=len, reverse=True))))
        # The same pieces for text that is normalised already.
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        sizes = [(1, 1) if p.type == BYTE_PIECE else (len(p.piece.encode()), len(p.piece.replace(SPACE, " ").encode()))
                 for p in proto.pieces]
        self.normal_bytes, self.plain_bytes = np.array(sizes, np.int64).T
        # Where no piece has a space mark after other characters, none spans two
        # chunks of marks and what follows, and chunks can be encoded one by one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.chunk = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s).+", re.S)
        self.unknown = self.pieces.unk_id()
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text the model sees and, for each of its bytes and its end, the source byte it comes from.

        At each position the longest source string in the character map is
        replaced; other characters stay.  No positions are returned where they
        follow from the piece sizes alone: no rule, no trimming, no mark in the text.
        """
        if not text:
            return "", None
        if not self.rules and not self.trim and SPACE not in text:
            return (SPACE if self.prefix else "") + text.replace(" ", SPACE), None
        out, sizes, at = [], [], 0

        def keep(part: str) -> None:
            out.extend(part)
            sizes.extend(len(c.encode()) for c in part)

        for hit in self.rule.finditer(text) if self.rules else ():
            keep(text[at:hit.start()])
            new = self.rules[hit[0]]
            out.extend(new or [""])
            sizes.extend([0] * (len(new or " ") - 1) + [len(hit[0].encode())])
            at = hit.end()
        keep(text[at:])
        ends = np.cumsum(sizes)
        starts = np.concatenate(([0], ends[:-1]))
        end = int(ends[-1])
        chars = [(c.replace(" ", SPACE), s) for c, s in zip(out, starts.tolist(), strict=True) if c]
        if self.trim:
            kept = [x for i, x in enumerate(chars) if x[0] != SPACE or i and chars[i - 1][0] != SPACE]
            while kept and kept[-1][0] == SPACE:
                end = kept.pop()[1]
            chars = kept
        if self.prefix and chars:
            chars.insert(0, (SPACE, chars[0][1]))
        source = np.fromiter((s + i * (c != SPACE) for c, s in chars for i in range(len(c.encode()))), np.int64)
        return "".join(c for c, _ in chars), np.append(source, end)

    def coded(self, chunks: set[str]) -> dict[str, bytes]:
        """The packed ids of at least ``chunks``."""
        new = [c for c in chunks if c not in self.known]
        found = {c: array("I", ids).tobytes()
                 for c, ids in zip(new, self.pieces.encode(new, num_threads=1), strict=True)} if new else {}
        if len(self.known) < REMEMBERED:
            self.known.update(found)
            return self.known
        return found | {c: self.known[c] for c in chunks if c not in found}

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids with begin and end ids, and for each id the byte where its piece ends.

        A piece begins where the one before ends.
        """
        normal = [self.normalise(text) for text in texts]
        chunks = [self.chunk.findall(n) for n, _ in normal]
        known = self.coded(set().union(*chunks))
        return [self.placed(text, np.frombuffer(b"".join([known[c] for c in own]), "<u4"), *n)
                for text, own, n in zip(texts, chunks, normal, strict=True)]

    def placed(self, text: str, ids: np.ndarray, normal: str,
               source: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        if self.unknown in ids:  # neighbours that are unknown make one piece
            ids = np.array(self.pieces.encode(normal), "<u4")
        total = len(text.encode())
        if source is None:
            ends = np.minimum(np.cumsum(self.plain_bytes[ids]) - self.prefix, total)
        else:
            ends = source[np.minimum(np.cumsum(self.normal_bytes[ids]), len(source) - 1)]
        return (np.concatenate(([self.whole.bos_id()], ids, [self.whole.eos_id()])).astype("<u4"),
                np.concatenate(([0], ends, [total])).astype("<u4"))

    def decode(self, ids: bytes) -> str:
        return self.whole.decode(np.frombuffer(ids, "<u4").tolist())


def parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about PART_BYTES at most, or one value."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def code_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, ``ends`` and ``decoded`` of every row of ``docs`` (``doc_id``, ``text``).

    The first two are packed little-endian unsigned 32-bit integers: the ids that the
    sentencepiece library gives the whole text, begin and end ids included, and
    the byte of the text's UTF-8 form at which each one's piece ends; the last is the
    text that the ids decode to.  A null text counts as empty and has begin and end
    ids alone.  One worker to a task does both ways, so that the model and its pieces
    are in memory once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in parts(batches, 1):
            coded = coder.encode([t or "" for t in batch.column(1).to_pylist()])
            ids, ends = ([x[k].tobytes() for x in coded] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(ends, pa.binary()),
                 pa.array(map(coder.decode, ids), pa.string())], ["doc_id", "ids", "ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, ends binary, decoded string")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Ids of every document with digests of the ids and of the text they decode to.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (code_texts(docs, model)
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "ends",
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests."""
    return encode_documents(documents(spark, sf_dir)).drop("ids", "ends")

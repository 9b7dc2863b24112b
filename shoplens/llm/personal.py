"""Personal data: exact forms, and identifiers and secrets that share their contexts."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import documents, small, stage

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No search starts inside a run that an earlier one has read, so that all take linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier though it has none of the exact forms, by the kind it could be.
LOOSE = (re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++"), re.compile(r"(?<![0-9])[0-9]++(?:[.:][0-9]++){2,}+"),
         re.compile(r"[0-9](?:[ -]?[0-9]){11,18}"), re.compile(r"[0-9() .-]{7,}+"),
         re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+"))
PHONE, SECRET = 3, 4
NUMBER = re.compile(r"[0-9]+")
# A word and the sign that may announce a value after it.
ANNOUNCED = re.compile(r"(\w+)\s*([:=#]?)")

ROUNDS = 3
# Counted words that are handed on at a time.
BATCH = 50_000
# A context counts when so many different identifiers follow it, and this share
# of its occurrences in different lines is followed by one.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.5
# Relative error of the sketch that rules out hopeless contexts.
SKETCH_ERROR = 0.2

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = str.maketrans("0123456789", "0246813579")
    return (sum(map(int, digits[-1::-2])) + sum(map(int, digits[-2::-2].translate(doubled)))) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """(start, kind, end) of every e-mail address, IP address, card and phone number.

    Each kind is matched from left to right without overlaps; what fails its
    check is dropped whole.  Every search takes time in proportion to the text.
    """
    found = []
    last = 0
    for hit in DOMAIN.finditer(text) if "@" in text else ():
        start = hit.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < hit.start():
            last = hit.end()
            found.append((start, 0, last))
    for hit in DOTTED.finditer(text):
        parts = hit[0].split(".")
        at = hit.start()
        for k in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[k:k + 4]):
                found.append((at, 1, end))
            at = end + 1
    for hit in GROUPED.finditer(text):
        digits = hit[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((hit.start(), 2, hit.end()))
    for hit in DIALLED.finditer(text) if "+" in text else ():
        if 9 <= sum(c in "0123456789" for c in hit[0]) <= 15:
            found.append((hit.start(), 3, hit.end()))
    return sorted(found)


def announcements(line: str) -> list[str]:
    """The contexts that a line offers: each word in lower case, with a sign such as ``:`` after it."""
    return "\n".join(word + sign for word, sign in ANNOUNCED.findall(line)).lower().split("\n")


class Contexts:
    """The contexts of places in a text: the last word before each, if on the same line."""

    def __init__(self, text: str) -> None:
        self.lines = text.split("\n")
        self.starts = [0, *accumulate(len(line) + 1 for line in self.lines)]
        self.read: dict[int, tuple[int, list[int], list[re.Match]]] = {}

    def before(self, place: int) -> tuple[str, int, int] | None:
        """Context of ``place``, key of its line and position in it; none inside a word or where a line starts."""
        i = bisect_right(self.starts, place) - 1
        if i not in self.read:
            words = list(ANNOUNCED.finditer(self.lines[i]))
            self.read[i] = digest(self.lines[i]), [w.start() for w in words], words
        key, starts, words = self.read[i]
        at = place - self.starts[i]
        k = bisect_left(starts, at) - 1
        return ((words[k][1] + words[k][2]).lower(), key, at) if k >= 0 and words[k].end(1) <= at else None


def digest(line: str) -> int:
    """A 64-bit key of a line."""
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def random_looking(word: str) -> bool:
    """Whether letters and digits take turns in a long word, as in keys and digests."""
    return len(word) >= 20 and len(NUMBER.findall(word)) >= 4


def loose_spans(text: str, exact: list[Span]) -> list[Span]:
    """Spans that may be identifiers or secrets and overlap no exact one."""
    found = []
    for kind, form in enumerate(LOOSE):
        for hit in form.finditer(text) if kind or "@" in text else ():
            start, end = hit.span()
            if kind == PHONE:
                start += len(hit[0]) - len(hit[0].lstrip(" ).-"))
                end -= len(hit[0]) - len(hit[0].rstrip(" ().-"))
                if end - start < 7:
                    continue
            elif kind == SECRET and (hit[0].isalpha() or not re.search("[0-9]", hit[0]) or not re.search("[A-Za-z]", hit[0])):
                continue
            found.append((start, kind, end))
    starts = np.array([s for s, _, _ in exact], np.int64)
    reach = np.maximum.accumulate(np.array([e for _, _, e in exact], np.int64)) if exact else starts
    before = np.searchsorted(starts, [e for _, _, e in found]) - 1
    return [f for f, k in zip(found, before.tolist(), strict=True) if k < 0 or reach[k] <= f[0]]


def find_mentions(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``exact`` spans and ``mentions``: these and loose ones, with their contexts."""
    span = "start:int,kind:int,end:int"
    exact_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    mention_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                       ("seed", pa.bool_()), ("context", pa.string()), ("value", pa.int64()),
                                       ("line", pa.int64()), ("at", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, mentions = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                sure = exact_spans(text)
                both = [(*s, True) for s in sure]
                both += [(*s, s[1] == SECRET and random_looking(text[s[0]:s[2]])) for s in loose_spans(text, sure)]
                exact.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in sure])
                contexts = Contexts(text) if both else None
                found = []
                for s, k, e, seed in both:
                    if place := contexts.before(s):
                        found.append({"start": s, "kind": k, "end": e, "seed": seed, "context": place[0],
                                      "value": digest(text[s:e]), "line": place[1], "at": place[2]})
                mentions.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(exact, exact_type), pa.array(mentions, mention_type)],
                ["doc_id", "row", "exact", "mentions"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(
        run, f"doc_id long, row long, exact array<struct<{span}>>, "
             f"mentions array<struct<{span},seed:boolean,context:string,value:long,line:long,at:int>>")


def line_contexts(docs: DataFrame) -> DataFrame:
    """``line``, ``context`` and ``n``: how often each possible context occurs in each line."""
    def packed(keys: list[int], words: list[str], counts: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(words, pa.string()), pa.array(counts, pa.int64())],
            ["line", "context", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words, counts = [], [], []
        for batch in batches:
            for text in batch.column(0):
                for line in (text.as_py() or "").split("\n"):
                    found = Counter(announcements(line))
                    keys += [digest(line)] * len(found)
                    words += found.keys()
                    counts += found.values()
                    if len(keys) >= BATCH:
                        yield packed(keys, words, counts)
                        keys, words, counts = [], [], []
        yield packed(keys, words, counts)

    return docs.select("text").mapInArrow(run, "line long, context string, n long")


def trusted_contexts(mentions: DataFrame, docs: DataFrame) -> DataFrame:
    """Contexts (``context``, ``kind``) after which an identifier is to be expected.

    ``mentions`` are edges between contexts and the values seen after them.  Known
    identifiers start with trust 1, others with 0.  In each round a context's
    confidence is the trust of the values after it over all its occurrences, and a
    value's trust is the chance that one of its contexts is right.  Both counts take
    each different line once, so that copies of a text change nothing.  A sketch of
    the lines per context first rules out common words: at five times its error
    they occur too often to reach the confidence asked for.  The others are counted exactly.
    """
    edges = stage(mentions.select("context", "kind", "value", "seed", "line", "at").distinct()
                  .groupBy("context", "kind", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n")),
                  "personal-edges")
    likely = stage(edges.groupBy("context", "kind").agg(F.count_if("seed").alias("seeds"), F.sum("n").alias("most"))
                   .filter(F.col("seeds") >= MIN_SEEDS).select("context", "kind", "most"), "personal-likely")
    within = lambda table: line_contexts(docs).join(small(table.select("context").distinct()), "context", "left_semi")
    rough = stage(within(likely).groupBy("context").agg(F.approx_count_distinct("line", SKETCH_ERROR).alias("lines")),
                  "personal-lines")
    likely = stage(likely.join(rough, "context").filter(F.col("lines") * MIN_CONFIDENCE <= 2 * F.col("most"))
                   .select("context", "kind"), "personal-within-reach")
    occurrences = stage(within(likely).distinct().groupBy("context").agg(F.sum("n").alias("occurrences")),
                        "personal-occurrences")
    likely = likely.join(occurrences, "context")
    trust = edges.groupBy("kind", "value").agg(F.max("seed").cast("double").alias("trust"))
    for turn in range(ROUNDS):
        scored = stage(
            edges.join(trust, ["kind", "value"]).groupBy("context", "kind")
            .agg(F.sum(F.col("trust") * F.col("n")).alias("trusted")).join(likely, ["context", "kind"])
            .select("context", "kind", F.least(F.lit(1.0), F.col("trusted") / F.col("occurrences"))
                    .alias("confidence")), "personal-contexts")
        if turn + 1 < ROUNDS:
            wrong = F.exp(F.sum(F.log1p(-F.least(F.coalesce("confidence", F.lit(0.0)), F.lit(0.999999)))))
            trust = (edges.join(scored, ["context", "kind"], "left").groupBy("kind", "value")
                     .agg(F.when(F.max("seed"), 1.0).otherwise(1 - wrong).alias("trust")))
    return scored.filter(F.col("confidence") >= MIN_CONFIDENCE).select("context", "kind")


def written(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, "secret")))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, the counts
    of exact forms; ``base_sha256``, a digest of their spans; ``spans``, these and
    the ones found by context; ``n_found``, how many of the latter there are; and
    ``n_secret``, how many of these are secrets such as access keys.
    A null or empty text has no spans.  Repeated rows each get their own result.
    """
    rows = stage(find_mentions(docs), "personal-rows")
    mentions = rows.select("doc_id", "row", F.inline("mentions"))
    contexts = trusted_contexts(mentions, docs)
    found = (mentions.filter(~F.col("seed") | (F.col("kind") == SECRET)).join(contexts, ["context", "kind"])
             .groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("found")))
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return (rows.drop("mentions").join(found, "row", "left")
            .withColumn("found", F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>")))
            .select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
                    F.sha2(written("exact"), 256).alias("base_sha256"),
                    written(F.concat("exact", "found")).alias("spans"),
                    F.size("found").cast("long").alias("n_found"),
                    F.size(F.filter("found", lambda s: s["kind"] == SECRET)).cast("long").alias("n_secret")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return find_personal_data(documents(spark, sf_dir))

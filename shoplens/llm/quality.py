"""Quality classifier trained by co-training: one view of the text, one of the page's metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import documents, stage

# Documents, about, that the classifiers learn from: with a label, and without.
LABELLED = 6000
UNLABELLED = 6000
ROUNDS = 4
# In each round a classifier labels this share of the unlabelled documents, if it
# is so sure of them.
SHARE = 0.05
SURE = 0.95
SHAPES = 1024
PLACES = 256
STEPS = 150

# Letters, digits and bytes beyond ASCII each count as one kind of character.
KINDS = bytes.maketrans(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
                        b"0" * 10 + b"A" * 26 + b"a" * 26 + b"a" * 128)


def text_view(text: str | None) -> np.ndarray:
    """What a text looks like: its runs of three kinds of character, and how much it repeats itself."""
    body = (text or "").encode("utf-8", "surrogatepass")
    words, lines = body.split(), [line for line in body.split(b"\n") if line.strip()]
    codes = np.frombuffer(b"  " + body.translate(KINDS), np.uint8).astype(np.uint32)
    runs = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(0x9E3779B1)
    counts = np.sqrt(np.bincount(runs >> np.uint32(32 - SHAPES.bit_length() + 1), minlength=SHAPES))
    own = (len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
           min(3.0, len(body) / max(1, len(words)) / 10), np.log1p(len(words)) / 10, 1.0)
    return np.concatenate((counts / max(1.0, np.linalg.norm(counts)), own)).astype(np.float32)


def page_view(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Where a page is from, its declared language and its declared length, as indicator features."""
    known = (f"source={source}", f"lang={lang}", f"length={int(np.log2(max(1, n_chars or 0)) * 2)}")
    vector = np.zeros(PLACES + 1, np.float32)
    vector[[zlib.crc32(k.encode("utf-8", "surrogatepass")) % PLACES for k in known]] = 1
    vector[-1] = 1
    return vector


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, decay: float) -> np.ndarray:
    """Weights of a logistic regression in which both classes count the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    w, ahead, step = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 4 / max(1.0, float((x[:500] ** 2).sum(1).mean()) if len(x) else 1.0)
    for k in range(STEPS if len(set(y.tolist())) == 2 else 0):
        new = ahead - step * (x.T @ (weight * (chance(x @ ahead) - y)) + decay * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def co_train(views: list[np.ndarray], y: np.ndarray, decay: float = 1e-5) -> list[tuple[np.ndarray, float, float]]:
    """(weights, scale, shift) per view; ``y`` is 1, 0 or, where there is no label, -1.

    In each round each view's classifier labels the documents it is surest of, and
    the other view learns from them.  A fifth of the labelled documents is kept
    aside to calibrate the log-odds of each view.
    """
    labelled = np.flatnonzero(y >= 0)
    aside, train = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    known = [{int(i): int(y[i]) for i in train} for _ in views]
    free = np.flatnonzero(y < 0)
    weights: list[np.ndarray] = []
    for turn in range(ROUNDS + 1):
        weights = []
        for view, labels in zip(views, known, strict=True):
            rows = np.array(sorted(labels), np.int64)
            weights.append(logistic(view[rows], np.array([labels[int(i)] for i in rows], np.float32), decay))
        if turn == ROUNDS or not len(free) or not len(train):
            break
        for k, (view, w) in enumerate(zip(views, weights, strict=True)):
            good = chance(view[free] @ w)
            for label, sure in ((1, good), (0, 1 - good)):
                best = np.argsort(-sure, kind="stable")[:max(1, int(SHARE * len(free)))]
                for i in free[best[sure[best] >= SURE]]:
                    known[1 - k].setdefault(int(i), label)
    fitted = []
    for view, w in zip(views, weights, strict=True):
        scores = np.stack((view[aside] @ w, np.ones(len(aside))), axis=1).astype(np.float32)
        scale, shift = logistic(scores, y[aside].astype(np.float32), 1e-3)
        fitted.append((w, float(max(scale, 0)), float(shift)))
    return fitted


def learn(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, float, float]]:
    """Train on about LABELLED and UNLABELLED documents, drawn by a hash of their ids."""
    marked = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    ids = stage(docs.select("doc_id").filter("doc_id is not null").distinct().join(marked, "doc_id", "left")
                .select("doc_id", F.coalesce("label", F.lit(-1)).alias("label")), "quality-ids")
    n = {r["known"]: r["count"] for r in ids.groupBy((F.col("label") >= 0).alias("known")).count().collect()}
    share = F.when(F.col("label") >= 0, LABELLED / max(LABELLED, n.get(True, 0))).otherwise(
        UNLABELLED / max(UNLABELLED, n.get(False, 0)))
    drawn = ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share)
    rows = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "label", *VIEWS)
    found = rows.mapInArrow(features, "doc_id long, label int, text binary, page binary").toPandas()
    if found.empty:
        return co_train([np.zeros((0, SHAPES + 5), np.float32), np.zeros((0, PLACES + 1), np.float32)], np.zeros(0))
    found = found.drop_duplicates("doc_id").sort_values("doc_id")
    return co_train([np.stack([np.frombuffer(v, np.float32) for v in found[name]]) for name in ("text", "page")],
                    found["label"].to_numpy())


VIEWS = ("text", "source", "lang", "n_chars")


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both views of rows (doc_id, label, text, source, lang, n_chars)."""
    for batch in batches:
        texts = [text_view(t.as_py()).tobytes() for t in batch.column(2)]
        pages = [page_view(*(v.as_py() for v in row)).tobytes() for row in zip(*batch.columns[3:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1).cast(pa.int32()), pa.array(texts, pa.binary()), pa.array(pages, pa.binary())],
            ["doc_id", "label", "text", "page"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of every row of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``, ``n_chars``).

    Returns ``doc_id``, ``text_score``, ``page_score``, ``score`` and ``kept``: the
    calibrated chance that a document is good by each view and by both, and
    whether it is at least one half.  ``labels`` has ``doc_id`` and ``quality`` (1 or
    0).  Nulls count as a value of their own, a null text as empty.  Without labels
    of both kinds every score is one half.
    """
    fitted = learn(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.zeros((batch.num_rows, 2))
            for i, (text, *page) in enumerate(zip(*batch.columns[1:], strict=True)):
                views = text_view(text.as_py()), page_view(*(v.as_py() for v in page))
                logits[i] = [scale * float(v @ w) + shift for v, (w, scale, shift) in zip(views, fitted, strict=True)]
            both = chance(logits.sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (chance(logits[:, 0]), chance(logits[:, 1]), both, both >= 0.5))],
                ["doc_id", "text_score", "page_score", "score", "kept"])

    return docs.select("doc_id", *VIEWS).mapInArrow(
        run, "doc_id long, text_score double, page_score double, score double, kept boolean")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of all documents."""
    return score_quality(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))

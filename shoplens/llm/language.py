"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import documents

# Hashed features of a text: its runs of two and of three characters.
FEATURES = 8192
# Documents per language, about, that the centroids are fitted on.
SAMPLE = 2000
CENTROIDS = 4
ROUNDS = 10
# The share of a centroid's own sample that may lie outside its radius.
OUTSIDE = 0.01
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of a text's hashed character n-grams; None if it has no letter.

    Letters are lower-cased, and everything between two words counts as one space.
    """
    words = NOT_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, words)):
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + codes[2:]
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    spread = np.concatenate((pairs, triples)) * np.uint32(0x27D4EB2F)
    return np.bincount(spread >> shift, minlength=FEATURES)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of ``counts``, of length one."""
    vector = np.log1p(counts) * idf
    return (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """ln((1 + n) / (1 + documents with the feature)) + 1 over all rows of ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(seen)], ["feature", "n"])

    counted = np.zeros(FEATURES + 1)
    for feature, n in texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").sum("n").collect():
        counted[feature] = n
    return np.log((1 + counted[-1]) / (1 + counted[:-1])) + 1


def clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors under cosine, and for each the cosine that nearly all its members reach."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(CENTROIDS, len(vectors))).astype(int)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c
                         for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    similar = vectors @ centres.T
    nearest = similar.argmax(axis=1)
    reach = [np.quantile(similar[nearest == k, k], OUTSIDE) if (nearest == k).any() else 1.0
             for k in range(len(centres))]
    return centres, np.array(reach)


def fit_centroids(labelled: DataFrame, idf: np.ndarray) -> list[tuple[str, np.ndarray, float]]:
    """(language, centroid, least cosine) from about SAMPLE documents of each language.

    ``labelled`` has ``text`` and ``lang``.  The sample is drawn by a hash of the
    text, so reruns draw the same one.
    """
    share = F.least(F.lit(1.0), F.lit(float(SAMPLE)) / F.count("*"))
    shares = labelled.groupBy("lang").agg(share.alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("lang", "text")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = [ngram_counts(t) for t in sorted(group["text"])]
        vectors = [weighted(c, idf) for c in counts if c is not None]
        if not vectors:
            return pd.DataFrame({"lang": [], "centre": [], "reach": []})
        centres, reach = clusters(np.stack(vectors))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.tobytes() for c in centres], "reach": reach})

    rows = sample.groupBy("lang").applyInPandas(fit, "lang string, centre binary, reach double").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    return [(r["lang"], np.frombuffer(r["centre"], np.float32), r["reach"]) for r in rows]


def predict_language(docs: DataFrame, idf: np.ndarray, centroids: list[tuple[str, np.ndarray, float]]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    The prediction is the language of the centroid with the greatest cosine, which
    is the score.  ``rejected`` marks texts farther from that centroid than nearly
    all it was fitted on.  A text that is null or has no letter gets ``und``, score
    0 and is rejected; so does every text when nothing was learned.
    """
    languages = [c[0] for c in centroids]
    matrix = np.stack([c[1] for c in centroids]) if centroids else None
    reach = [c[2] for c in centroids]

    def judge(text: str | None) -> tuple[str, float, bool]:
        counts = ngram_counts(text) if centroids else None
        if counts is None:
            return "und", 0.0, True
        similar = matrix @ weighted(counts, idf)
        best = int(similar.argmax())
        return languages[best], float(min(max(similar[best], 0), 1)), bool(similar[best] < reach[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[k] for f in found], kind)
                       for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(column: str = "doc_id") -> Column:
    """True for the fifth of the documents that is kept for testing; false for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from four fifths of those with a label."""
    docs = documents(spark, sf_dir)
    labelled = docs.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
                           & F.col("text").isNotNull()).select("text", "lang")
    idf = inverse_frequencies(labelled)
    return (predict_language(docs, idf, fit_centroids(labelled, idf))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"))

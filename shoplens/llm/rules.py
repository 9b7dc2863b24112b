"""Quality rules whose cutoffs reject, with proven confidence, few good documents."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import documents, stage

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# For each measure of a text, what it divides and the cutoffs its rule may take.
# A text above the cutoff is rejected.
MEASURES = {
    "symbols": ("n_symbols / word_chars", (0.01, 0.02, 0.05, 0.1, 0.2, 0.3)),
    "word_length": ("word_chars / n_words", (10, 12, 15, 20, 30, 50)),
    "dup_lines": ("n_dup_lines / n_lines", (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeats": ("n_repeat_words / n_words", (0.05, 0.1, 0.2, 0.3, 0.4)),
}
# Cutoffs of all measures, in their order above, that are tried together.  Each set is
# at least as strict as the one before; symbols and long words, which are rare in
# good texts, come down before repeated lines and phrases, which aren't.
SETS = (
    (0.3, 50, 0.7, 0.4), (0.2, 30, 0.7, 0.4), (0.1, 20, 0.7, 0.4), (0.05, 15, 0.7, 0.4), (0.05, 15, 0.5, 0.3),
    (0.02, 12, 0.5, 0.3), (0.01, 10, 0.5, 0.3), (0.01, 10, 0.3, 0.3), (0.01, 10, 0.3, 0.2), (0.01, 10, 0.2, 0.2),
    (0.01, 10, 0.2, 0.1), (0.01, 10, 0.1, 0.1), (0.01, 10, 0.05, 0.05))
# All rules together may reject this share of a stratum's good documents; the
# chance that the true share is greater in any stratum is at most ERROR.
FALSE_REJECTION = 0.02
ERROR = 0.05
# The part of ERROR that is kept for cutoffs proven one by one.
SINGLE_ERROR = 0.05
# The column that holds a document's measures beside its own columns.
FEATURES = "rule_features__"


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use in one struct column, named by FEATURES.

    Needs ``text``; a null text has no words.  Each step is a projection of its
    own, so that arrays used several times are built once.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    text = F.coalesce("text", F.lit(""))
    symbol = F.lit(False)
    for character in SYMBOLS:
        symbol = symbol | F.contains(text, F.lit(character))
    has_word = lambda line: F.translate(line, " \t\x0b\x0c\r", "") != ""
    worded = F.filter("lines__", has_word)
    counts = F.struct(
        F.size("words__").cast("long").alias("n_words"),
        F.length(F.array_join("words__", "")).cast("long").alias("word_chars"),
        F.when(symbol, F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)
        .cast("long").alias("n_symbols"),
        F.size("lines__").cast("long").alias("n_lines"),
        F.when(F.size("lines__") == F.size(F.array_distinct("lines__")), 0)
        .otherwise(F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"))

    # A window's hash gives way in its last bits to the window's position, so that
    # sorting plain numbers brings equal windows together; their words are compared.
    place = F.expr("shiftleft(1L, length(bin(size(hashes__)))) - 1")
    windows = F.when(F.size("hashes__") > 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size("hashes__") - 3),
        lambda i: F.xxhash64(F.get("hashes__", i), F.get("hashes__", i + 1), F.get("hashes__", i + 2))
        .bitwiseAND(F.bitwise_not(F.col("place__"))).bitwiseOR(i.cast("long")))))
    meets_next = F.filter(F.sequence(F.lit(0), F.size("windows__") - 2), lambda i: F.get("windows__", i).bitwiseXOR(
        F.get("windows__", i + 1)) <= F.col("place__"))
    position = lambda i: F.get("windows__", i).bitwiseAND(F.col("place__")).cast("int")
    same = lambda p, q: F.slice("hashes__", p + 1, 3) == F.slice("hashes__", q + 1, 3)
    covered = F.array_distinct(F.flatten(F.transform(
        F.filter(meets_next, lambda i: same(position(i), position(i + 1))),
        lambda i: F.concat(*(F.sequence(position(k), position(k) + 2) for k in (i, i + 1))))))
    return (docs.select(*own, F.array_remove(F.split(text, SPACES), "").alias("words__"),
                        F.split(text, "\n").alias("lines__"))
            .select(*own, counts.alias("counts__"), F.transform("words__", lambda w: F.xxhash64(w)).alias("hashes__"))
            .select(*own, "counts__", "hashes__", place.alias("place__"))
            .select(*own, "counts__", "hashes__", "place__", windows.alias("windows__"))
            .select(*own, F.col("counts__").withField(
                "n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).alias(FEATURES)))


def base_failed(features: str = FEATURES) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return ((F.col(f"{features}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{features}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{features}.n_words")))


def measures() -> dict[str, Column]:
    """Each rule's measure of a row; null where it would divide by zero."""
    ratio = lambda a, b: F.try_divide(F.col(f"{FEATURES}.{a}"), F.col(f"{FEATURES}.{b}"))
    return {name: ratio(*what.split(" / ")) for name, (what, _) in MEASURES.items()}


def binomial_tail(n: str, k: str, rate: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of chance ``rate``, summed term by term in logarithms."""
    step = lambda acc, j: F.struct(
        (acc["log"] + F.log((F.col(n) - j + 1) / j) + math.log(rate / (1 - rate))).alias("log"),
        (acc["sum"] + F.exp(acc["log"] + F.log((F.col(n) - j + 1) / j) + math.log(rate / (1 - rate)))).alias("sum"))
    first = F.col(n) * math.log(1 - rate)
    return F.aggregate(F.when(F.col(k) > 0, F.sequence(F.lit(1).cast("long"), F.col(k)))
                       .otherwise(F.array().cast("array<bigint>")),
                       F.struct(first.alias("log"), F.exp(first).alias("sum")), step, lambda acc: acc["sum"])


def fit_cutoffs(featured: DataFrame, labels: DataFrame, rate: float = FALSE_REJECTION,
                error: float = ERROR) -> DataFrame:
    """The cutoff of each rule by stratum (``lang``): one row per stratum, one column per rule.

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1.  Cutoffs are
    safe when the exact binomial test refutes, on the good documents that pass the
    base rules, that they reject more than ``rate``.  The error is shared among the
    strata, but not among SETS: each set rejects all that the one before rejects, so
    the first unsafe one is wrongly accepted whenever a later one is.  The strictest
    safe set is taken.  Where even the first fails, as in a language without spaces,
    each rule takes its lowest cutoff that is safe alone for the rule's part of
    ``rate``; a rule without one has a null cutoff and rejects nothing.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    held = (featured.filter(~base_failed()).join(good, "doc_id", "left_semi")
            .select(F.coalesce("lang", F.lit("")).alias("stratum"), *(m.alias(k) for k, m in measures().items())))
    sets = [dict(zip(MEASURES, cuts, strict=True)) for cuts in SETS]
    singles = [{name: cut} for name, (_, cuts) in MEASURES.items() for cut in cuts]

    def tried(cuts: dict[str, float]) -> Column:
        above = reduce(Column.__or__, (F.coalesce(F.col(name) > cut, F.lit(False)) for name, cut in cuts.items()))
        return F.struct(F.count_if(above).alias("k"), *(
            F.lit(cuts.get(name)).cast("double").alias(f"{name}_cutoff") for name in MEASURES))

    counted = stage(held.groupBy("stratum").agg(
        F.count("*").alias("n"), F.array(*map(tried, sets)).alias("sets"),
        F.array(*map(tried, singles)).alias("singles")), "rules-tries")
    strata = max(1, counted.count())

    def lowest_safe(tries: str, share: float, chance: float) -> DataFrame:
        return (counted.select("stratum", "n", F.inline(tries)).filter(F.col("k") < F.col("n") * share)
                .filter(binomial_tail("n", "k", share) <= chance / strata)
                .groupBy("stratum").agg(*(F.min(f"{name}_cutoff").alias(f"{name}_cutoff") for name in MEASURES)))

    together = lowest_safe("sets", rate, error * (1 - SINGLE_ERROR))
    alone = lowest_safe("singles", rate / len(MEASURES), error * SINGLE_ERROR / len(singles))
    return together.union(alone.join(together, "stratum", "left_anti"))


def judged(featured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``featured`` with ``kept__``: false where a base rule fails or a measure lies above its cutoff."""
    above = [F.coalesce(m > F.col(f"{name}_cutoff"), F.lit(False)) for name, m in measures().items()]
    rejected = base_failed()
    for rule in above:
        rejected = rejected | rule
    return (featured.join(cutoffs, F.coalesce(featured["lang"], F.lit("")) == cutoffs["stratum"], "left")
            .select(*(featured[f"`{c}`"] for c in featured.columns), (~rejected).alias("kept__")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns.

    Short texts, null and empty ones included, fail.  Without labels only the base
    rules apply.  Repeated rows are judged alike.
    """
    featured = stage(with_features(docs), "rules-docs")
    return judged(featured, stage(fit_cutoffs(featured, labels), "rules-cutoffs")).filter("kept__").select(
        *(f"`{c}`" for c in docs.columns))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by rules fitted on the labelled ones."""
    docs = documents(spark, sf_dir).select("doc_id", "lang", "text")
    featured = stage(with_features(docs).drop("text"), "rules-features")
    cutoffs = stage(fit_cutoffs(featured, spark.read.parquet(f"{sf_dir}/labels.parquet")), "rules-cutoffs")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged(featured, cutoffs).select(
        "doc_id", *(f"{FEATURES}.{n}" for n in names), base_failed().alias("base_failed"), F.col("kept__").alias("kept"))

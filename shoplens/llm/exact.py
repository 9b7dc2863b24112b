"""Exact duplicates through an extendible-hash index kept as shared files."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import documents, small, stage

# Keys that one bucket of the index may hold before it is split.
BUCKET_KEYS = 10_000


def with_buckets(entries: DataFrame, n_keys: int, bucket_keys: int) -> DataFrame:
    """``entries`` (``key``, ...) with the ``bucket`` of the index that each belongs to.

    The directory doubles until no bucket is overfull: the leading bits of a key
    name a leaf, and a leaf belongs to the shortest of its prefixes that covers at
    most ``bucket_keys`` entries.  All lengths are tried at once, on counts by leaf.
    """
    depth = (n_keys // bucket_keys).bit_length() + 3
    leaf = F.shiftrightunsigned("key", 64 - depth).alias("leaf")
    prefix = F.expr(f"shiftrightunsigned(leaf, {depth} - bits)")
    tried = (entries.groupBy(leaf).agg(F.count("*").alias("n"))
             .select("leaf", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
             .withColumn("prefix", prefix))
    fits = (tried.groupBy("bits", "prefix").agg(F.sum("n").alias("n"))
            .filter((F.col("n") <= bucket_keys) | (F.col("bits") == depth)).drop("n"))
    buckets = (tried.join(fits, ["bits", "prefix"]).groupBy("leaf").agg(F.min("bits").alias("bits"))
               .select("leaf", F.expr(f"shiftleft(shiftrightunsigned(leaf, {depth} - bits), {depth} - bits)")
                       .alias("bucket")))
    return entries.withColumn("leaf", leaf).join(buckets, "leaf").drop("leaf")


def exact_groups(docs: DataFrame, key_bits: int = 64, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Groups of documents whose texts are equal once A-Z are lower-cased.

    One row per input row: ``doc_id``, ``keep_id`` (the largest doc_id of its
    group), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as
    empty.  A null doc_id is kept only where its group has no other; rows that
    repeat a doc_id are one document, so they are kept together.

    Texts meet under a hash of ``key_bits`` bits.  Where several rows share a key,
    their bytes are compared, and if they differ, the texts themselves chain the
    key's entries apart.  Each bucket's entries are written by the task that owns
    its range of keys.
    """
    body = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    texts = (docs.select("doc_id", body.alias("body"))
             .withColumn("key", F.shiftright(F.xxhash64("body"), 64 - key_bits)))
    rows = stage(texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"),
                              F.lit(None).cast("string").alias("chain")), "exact-rows")
    keys = stage(rows.groupBy("key").agg(F.count("*").alias("n")), "exact-keys")
    shared = texts.select("key", "body").join(
        small(keys.filter("n > 1").select("key")), "key", "left_semi")
    clashes = stage(shared.groupBy("key").agg(F.min("body").alias("first"), F.max("body").alias("last"))
                    .filter("first <> last").select("key", F.lit(True).alias("clash")), "exact-clashes")
    if not clashes.isEmpty():
        rows = stage(texts.join(clashes, "key", "left")
                     .select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"),
                             F.when(F.col("clash"), F.col("body")).alias("chain")), "exact-rows")
    entries = rows.groupBy("key", "chain").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index = stage(with_buckets(entries, keys.count(), bucket_keys)
                  .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "exact-index")
    same = (rows["key"] == index["key"]) & rows["chain"].eqNullSafe(index["chain"])
    return rows.join(index, same).select(
        rows["doc_id"], "keep_id", "group_size", rows["doc_id"].eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by equal text, A-Z lower-cased, and mark the one that stays."""
    return exact_groups(documents(spark, sf_dir))

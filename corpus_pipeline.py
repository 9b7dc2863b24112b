"""A corpus for language-model training: filtered, deduplicated, mixed and tokenised.

Each stage takes the documents that the one before kept and hands on a table with
the columns of documents; the last one gives the token ids.  ``run`` writes every
stage's result to the shared folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import stage
from shoplens.llm.lines import drop_repeated_lines
from shoplens.llm.mixture import repeat_documents
from shoplens.llm.pieces import encode_documents
from shoplens.llm.rules import keep_good_documents
from shoplens.llm.simhash import one_per_group


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, fitted on the labelled ones."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat another; one left without words goes."""
    return drop_repeated_lines(docs).filter(
        (F.col("n_removed__") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("n_removed__")


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return repeat_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the spans of their pieces."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_dedup),
    ("source mixing", source_mixing),
    ("SentencePiece encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

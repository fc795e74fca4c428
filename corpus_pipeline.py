"""Prepare the ``documents`` table for language-model training, stage by stage.

Every stage takes what the one before kept, and its result is written before
the next one reads it, so a failed run can go on from the last full stage.
The first stage gives every row a key of its own, since ids may be missing or
repeat; later stages tell rows apart by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm import byte_bpe, mixing, quality_rules, secret_scan, similar_texts
from biomonitor.llm.common import read_table
from biomonitor.session import materialize

ROW = "row_key"


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, and give each row its key."""
    docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    return quality_rules.passing(quality_rules.quality_ledger(docs), "v1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-equal texts, that with the smallest id."""
    groups = similar_texts.similar_groups(docs.select(F.col(ROW).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return docs.join(first, ROW, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secret_scan.redact(docs, key=ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares by leaving out or repeating documents."""
    return mixing.mixed_documents(docs, key=ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts that are left: ``doc_id`` and ``ids``."""
    return byte_bpe.encode(docs, byte_bpe.ranks_file())


STAGES = [
    ("quality_rules", keep_sound),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

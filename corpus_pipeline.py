"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.near_duplicates import near_duplicate_groups
from driftwatch.llm.packing import pack_documents
from driftwatch.llm.quality import judge_lines
from driftwatch.llm.repeats import drop_repeats
from driftwatch.llm.spread import drop_widespread_lines
from driftwatch.llm.tokens import tokenizer_file
from driftwatch.session import cut_lineage


def _with_text(doc: str, text: Column, like: DataFrame) -> list[Column]:
    """The columns of a document whose text has changed."""
    changed = {"text": text, "n_chars": F.length(text)}
    return [changed.get(c, F.col(f"{doc}.`{c}`")).cast(like.schema[c].dataType).alias(c) for c in like.columns]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop noisy lines, then documents that fail the rules or lost too much."""
    return judge_lines(docs).where("kept").select(_with_text("doc", F.col("clean_text"), docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that stand on many sources; every document stays."""
    return drop_widespread_lines(docs).select(_with_text("doc", F.col("clean_text"), docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (and those without an id)."""
    copies = near_duplicate_groups(docs, words=5).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too, in whole characters; every document stays."""
    return drop_repeats(docs, readable=True).select(_with_text("rest", F.col("kept"), docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place each document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

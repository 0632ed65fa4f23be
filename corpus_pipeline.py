"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before has kept. ``run`` writes every stage's result as Parquet below the
session's checkpoint folder and reads it again, so a lost executor costs part of one stage, and each
result can be looked at afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import lines, near_duplicates, packing, passages, quality
from tripscope.llm.queries import tokenizer_file
from tripscope.session import checkpoint_root, work_dir


def _chosen(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` keeps; those without a doc_id can't be chosen and leave."""
    return docs.join(judged.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the columns of the stage before; ``n_chars``, if there, follows the new text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source."""
    return _chosen(docs, quality.judge_quality(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line blocks that stand in an earlier document."""
    return _measured(lines.remove_repeated_chunks(docs), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return _chosen(docs, near_duplicates.near_duplicate_groups(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return _measured(passages.remove_repeated_passages(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``sf_dir`` after all stages."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

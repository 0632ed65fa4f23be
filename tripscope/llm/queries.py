"""The operators applied to whole tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``labels.parquet``. Vocabulary files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import (hard_negatives, lines, manifest, mixing, near_duplicates, nearest, packing, quality,
                           segmentation, token_counts, toxicity, urls)
from tripscope.session import checkpoint_root

URL_RULES = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"),
             urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/")]

#: As many documents, and as much attention cost, as 2,048 tokens can have: they weigh in the choice of a
#: sequence without ruling one out.
SEQUENCE = packing.Capacity(tokens=2048, documents=2048, attention=2048 ** 2)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(), SEQUENCE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the thresholds of its language and source."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line blocks that stand earlier in the corpus."""
    return lines.remove_repeated_chunks(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file())


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url rules allow or block every page."""
    return urls.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and a similarity of 0.8."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=4)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones outside the held-out fifth."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, with their piece ids and the text that decoding gives back."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = segmentation.sample_segmentations(_table(spark, folder, "documents"), model, decoded=True)
    return found.select(
        "doc_id", "sample", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "log_probability",
        "log_inclusion", F.length("decoded").cast("long").alias("n_chars"), "ids", "decoded")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which a third lost their capitals."""
    text = F.col("text")
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest.merkle_manifest(_table(spark, folder, "documents"), {
        "text": F.when(lost, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)})


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of every document; sources weigh 1, 2 and 3 in turn and repeat three times at most."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weight=F.col("place") % 3 + 1)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after every seventh moved on to the next of ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)

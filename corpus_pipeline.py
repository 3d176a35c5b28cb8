"""The corpus pipeline: from raw documents to packed training sequences.

Poor documents go, then exact copies, then all but one of each group of near
copies; secrets in the rest are masked, and the texts are packed. Every stage is
written as Parquet and read again by the next, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.llm import exact_dedup, jaccard_join, packing, quality, secret_scan
from curbside.llm.jobs import tokenizer_text
from curbside.session import fresh_dir
from curbside.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, weighed together, take for good."""
    return quality.drop_poor(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_similar(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_first_copies),
    ("near duplicates", keep_distinct),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Corpus jobs over a folder of tables: ``documents`` and ``pages``.

Each takes the session and the folder, reads the whole table and returns its
full result.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    byte_pairs,
    decontamination,
    exact_dedup,
    fill_in_middle,
    jaccard_join,
    packing,
    page_text,
    pseudonyms,
    quality,
    secret_scan,
    substring_dedup,
    web_archives,
    whitening,
)
from curbside.session import fresh_dir
from curbside.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by format-preserving pseudonyms.
    Set ``spark.curbside.pseudonymKey`` to a secret of your own to get the same
    pseudonyms again; without it, each run draws a key that nobody knows."""
    key = spark.conf.get("spark.curbside.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_documents(spark, folder).select("doc_id", "text"), key)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics, probability and verdict of every document."""
    return quality.judge_quality(_documents(spark, folder))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts and the row that stays, for every document."""
    return exact_dedup.copy_groups(_documents(spark, folder))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The link component of near-equal texts of every document."""
    return jaccard_join.similar_groups(_documents(spark, folder))


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, from ``folder`` or ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_documents(spark, folder), tokenizer_text("word_bpe_49k.json", tokenizers), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = _documents(spark, folder).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def joined(keep=lambda s: F.lit(True)):
        return F.array_join(F.transform(F.filter("found", keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = ("assign", "access", "hex")
    return found.select("doc_id", *map(count, base), F.sha2(joined(lambda s: s["kind"].isin(*base)), 256).alias("base_sha256"),
                        joined().alias("spans"))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer_text("byte_bpe_50k.json", tokenizers)
    ids = byte_pairs.encode(_documents(spark, folder).select("doc_id", "text"), vocabulary).drop("text")
    return byte_pairs.decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as ARC, convert the archives to WARC and read them back."""
    arc, warc = fresh_dir(spark, "arc"), fresh_dir(spark, "warc")
    web_archives.write_arc(spark.read.parquet(table_path(folder, "pages")), arc)
    web_archives.arc_to_warc(spark, arc, warc)
    return web_archives.read_warc(spark, warc).drop("payload")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out."""
    return page_text.extract(spark.read.parquet(table_path(folder, "pages")))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words without the passages that occur earlier."""
    return substring_dedup.remove_repeats(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding, one row each."""
    found = whitening.whiten(spark.read.parquet(table_path(folder, "embeddings")))
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut for filling in its middle, with digests of the
    result and of the text restored from it."""
    found = fill_in_middle.rearrange(_documents(spark, folder))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that also stand in a benchmark text."""
    found = decontamination.find_leaks(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")

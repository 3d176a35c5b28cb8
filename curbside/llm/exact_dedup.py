"""Exact deduplication by content hash, with a byte comparison inside groups.

Texts are equal when they agree after each run of white space is replaced by
one space. Rows are grouped by the 128-bit hash of that text *and* the text
itself: the hash spreads the groups, the bytes keep two texts that share a hash
apart. The aggregate combines copies before the shuffle, so a group that holds
a third of all rows sends one row per input split. The rows then look up their
group by hash and SHA-256, a many-to-one join of narrow rows that adaptive
execution can split when one group is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.text import spaced


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``. The row with
    the smallest id of a group stays; a NULL id stays only in a group without
    any other id. NULL text equals empty text and text of spaces equals one
    space. Rows that repeat an id are all counted in ``group_size`` and share
    ``kept``. An empty table gives an empty result; other columns are ignored.
    """
    ids = docs.select(F.col(id_col).alias("id"), spaced(text_col).alias("bytes"))
    hashed = ids.select("id", F.unhex(F.md5("bytes")).alias("hash"), F.sha2("bytes", 256).alias("text_sha256"))
    groups = (ids.groupBy(F.unhex(F.md5("bytes")).alias("hash"), "bytes")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size"))
    return hashed.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns (see ``copy_groups``). Rows
    that repeat the id of the row that stays, with the same text, stay too."""
    keep = copy_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__keep")).distinct()
    return docs.join(keep, docs[id_col].eqNullSafe(keep["__keep"]), "left_semi")

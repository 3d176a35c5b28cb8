"""Text columns as the native operators read them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: the separators between words.
SPACES = r"[\x20\x09-\x0D]+"


def body(text: str) -> Column:
    """The text column ``text``; NULL counts as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def spaced(text: str) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(body(text), SPACES, " ")


def word_list(text: str) -> Column:
    """The words of the text, in order: an empty array when it has none."""
    return F.filter(F.split(body(text), SPACES), lambda w: w != "")

"""Text matching and normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locality appended to a free-text address to form its gazetteer lookup key.
DEFAULT_LOCALITY = "LOS ANGELES, CA"

# Unicode-aware white space (Java regex).
_WS = r"(?U)\s"

# A plain, optionally signed decimal number.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space of any kind (Spark's ``trim``
    only strips blanks)."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def collapse_space(text: Column) -> Column:
    """Turn every run of white space into a single blank."""
    return F.regexp_replace(text, rf"{_WS}+", " ")


def address_lookup_key(address: Column, locality: str = DEFAULT_LOCALITY) -> Column:
    """Lookup key of a free-text address: trimmed, locality appended,
    upper-cased, white-space runs collapsed."""
    return collapse_space(F.upper(F.concat(trim_space(address), F.lit(", " + locality))))


def candidate_key(key: Column) -> Column:
    """Normalise a gazetteer key the same way, without appending a locality."""
    return collapse_space(F.upper(trim_space(key)))


def like_contains(pattern_text: Column) -> Column:
    """LIKE pattern matching ``pattern_text`` anywhere, upper-cased.

    ``%`` and ``_`` keep their wildcard meaning; a backslash is doubled so it
    stays literal under LIKE's default escape character.
    """
    escaped = F.regexp_replace(F.upper(pattern_text), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def street_matches(blockface: Column, street_name: Column) -> Column:
    """Case-insensitive substring match of a street name in a blockface;
    NULL blockfaces never match."""
    return F.coalesce(F.like(F.upper(blockface), like_contains(street_name)), F.lit(False))


def or_default(text: Column, default: str) -> Column:
    """``default`` when the text is NULL or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def decimal_to_double(text: Column) -> Column:
    """A decimal-number text to double; anything else (NULL, empty, ``n/a``)
    gives NULL. Zero stays 0.0."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def strip_code_fence(text: Column) -> Column:
    """Trim, drop one opening ```json or ``` fence, one closing ``` fence, trim.

    An upper-case ```JSON fence is not a recognised opening and is left alone.
    """
    t = trim_space(text)
    t = F.when(t.startswith("```json"), F.substring(t, 8, 1 << 30)) \
        .when(t.startswith("```"), F.substring(t, 4, 1 << 30)).otherwise(t)
    t = F.when(t.endswith("```"), F.substring(t, F.lit(1), F.length(t) - 3)).otherwise(t)
    return trim_space(t)

"""Address resolution against a gazetteer of geocoder candidates.

Exact lookup of a normalised key replaces a per-row call to an online
geocoder: the address table and the gazetteer are joined, so resolving
millions of addresses is one shuffle join, not millions of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.text import DEFAULT_LOCALITY, address_lookup_key, candidate_key, trim_space
from curbside.operators.text_index import pairs_within_two_edits


def best_candidates(candidates: DataFrame) -> DataFrame:
    """One usable point per normalised key: non-NULL coordinates, smallest
    ``match_rank``, ties to the smallest lat then lng."""
    usable = candidates.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    best = F.min(F.struct("match_rank", "lat", "lng")).alias("b")
    return (usable.select(candidate_key(F.col("address_key")).alias("address_key"),
                          "match_rank", "lat", "lng")
            .groupBy("address_key").agg(best)
            .select("address_key", F.col("b.lat").alias("lat"), F.col("b.lng").alias("lng")))


def resolve_addresses(addresses: DataFrame, candidates: DataFrame, address_col: str = "address",
                      locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """One row per distinct non-NULL address text: ``address, address_key,
    lat, lng, resolved``. Empty (or blank) addresses never resolve."""
    distinct = addresses.select(F.col(address_col).alias("address")).where(F.col("address").isNotNull()).distinct()
    keyed = distinct.select("address", address_lookup_key(F.col("address"), locality).alias("address_key"),
                            (trim_space(F.col("address")) != F.lit("")).alias("__nonblank"))
    joined = keyed.join(best_candidates(candidates), "address_key", "left")
    ok = F.col("__nonblank") & F.col("lat").isNotNull()
    return joined.select("address", "address_key",
                         F.when(ok, F.col("lat")).alias("lat"), F.when(ok, F.col("lng")).alias("lng"),
                         ok.alias("resolved"))


def unresolved_addresses(requests: DataFrame, candidates: DataFrame,
                         tool: str = "find_parking_near_address") -> DataFrame:
    """Lookup keys of searched addresses that did not resolve, ranked input for
    gazetteer fixes: ``address_key, requests, sessions, first_requested,
    last_requested``."""
    reqs = requests.where((F.col("tool") == tool) & F.col("address").isNotNull())
    res = resolve_addresses(reqs, candidates).where(~F.col("resolved")).select("address", "address_key")
    return (reqs.join(res, "address")
            .groupBy("address_key")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("session_id").alias("sessions"),
                 F.min("requested_at").alias("first_requested"), F.max("requested_at").alias("last_requested")))


def suggest_addresses(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Known addresses for searched ones that could not be found: ``address_key,
    suggestion, edits, lat, lng`` for all keys at most two typing errors apart, in the
    house number too."""
    searched = resolve_addresses(requests, candidates).where(~F.col("resolved"))
    known = best_candidates(candidates).withColumnRenamed("address_key", "suggestion")
    return pairs_within_two_edits(searched, known, "address_key", "suggestion").join(known, "suggestion") \
        .select("address_key", "suggestion", "edits", "lat", "lng")


STREET_OF_KEY = r"(?U),\s*LOS ANGELES,\s*CA$"
HOUSE_NUMBER = r"^([0-9]+)\b"


def _street_text(text):
    """Upper-cased, blank-collapsed address text without the locality."""
    return F.regexp_replace(candidate_key(text), STREET_OF_KEY, "")


def _block_key(street):
    """What an address is looked up by: its house number, else its longest word."""
    number = F.regexp_extract(street, HOUSE_NUMBER, 1)
    words = F.transform(F.split(street, " "), lambda w: F.struct(F.length(w).alias("n"), w.alias("w")))
    return F.when(number != "", F.concat(F.lit("#"), number)).otherwise(F.array_max(words)["w"])


def _block_keys(street):
    """What a gazetteer entry is found by: its house number and each of its words."""
    return F.array_distinct(F.concat(F.array(_block_key(street)), F.split(street, " ")))


def fuzzy_geocode(addresses: DataFrame, candidates: DataFrame, address_col: str = "address",
                  min_score: float = 0.8) -> DataFrame:
    """Resolve addresses, falling back to similarity for misspelt or partial
    ones: ``address, address_key, lat, lng, score, method, resolved``.

    Exact key matches come first (``method = 'exact'``, score 1). Others are
    compared only with gazetteer entries sharing their house number (without
    one, their longest word), or at most two typing errors away, also in the
    number -- joins on keys, never all pairs -- by edit distance relative to the longer text, a candidate that contains the text, or
    with a house number begins with it, counting as 0.9. The
    best entry at or above ``min_score`` wins (ties to the smallest key);
    ``method = 'fuzzy'``.
    """
    exact = resolve_addresses(addresses, candidates, address_col)
    known = best_candidates(candidates).select(F.col("address_key").alias("cand_key"), _street_text(F.col("address_key")).alias("street"), "lat", "lng")
    todo = exact.where(~F.col("resolved") & (trim_space(F.col("address")) != "")).select(
        "address", _street_text(F.col("address")).alias("q")).withColumn("block", _block_key(F.col("q")))
    blocked = todo.join(known.withColumn("block", F.explode(_block_keys(F.col("street")))).hint("merge"), "block")
    mistyped = pairs_within_two_edits(todo, known, "q", "street").drop("edits")
    pairs = blocked.unionByName(todo.join(mistyped, "q").join(known, "street"))
    longest = F.greatest(F.length("q"), F.length("street"))
    score = F.lit(1.0) - F.levenshtein(F.col("q"), F.col("street")) / longest
    within = F.when(F.col("block").startswith("#"), F.col("street").startswith(F.col("q"))) \
        .otherwise(F.concat(F.lit(" "), "street").contains(F.concat(F.lit(" "), "q")))
    score = F.greatest(score, F.when(within & (F.length("q") >= 5), F.lit(0.9)).otherwise(F.lit(0.0)))
    scored = pairs.withColumn("score", score).where(F.col("score") >= F.lit(min_score))
    pick = scored.groupBy("address").agg(
        F.min(F.struct((-F.col("score")).alias("s"), F.col("cand_key").alias("k"), "lat", "lng")).alias("m"))
    fuzzy = pick.select("address", F.col("m.k").alias("fkey"), F.col("m.lat").alias("flat"),
                        F.col("m.lng").alias("flng"), (-F.col("m.s")).alias("fscore"))
    out = exact.join(fuzzy, "address", "left")
    hit = F.col("fkey").isNotNull()
    return out.select(
        "address",
        F.when(F.col("resolved"), F.col("address_key")).otherwise(F.col("fkey")).alias("address_key"),
        F.when(F.col("resolved"), F.col("lat")).otherwise(F.col("flat")).alias("lat"),
        F.when(F.col("resolved"), F.col("lng")).otherwise(F.col("flng")).alias("lng"),
        F.when(F.col("resolved"), F.lit(1.0)).otherwise(F.col("fscore")).alias("score"),
        F.when(F.col("resolved"), F.lit("exact")).when(hit, F.lit("fuzzy")).alias("method"),
        (F.col("resolved") | hit).alias("resolved"))

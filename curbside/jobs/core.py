"""Jobs for the pipeline tables and the three assistant tools."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.time import utc_instant
from curbside.jobs.common import enriched, history, new_warehouse, tables, warehouse
from curbside.operators.latest import latest_per_key
from curbside.operators.merge import ensure_history, read_history
from curbside.plans import date_profiles, meter_history, pipeline, rate_changes, search, sql_names
from curbside.plans.pipeline import Warehouse
from curbside.session import fresh_dir
from curbside.sources import versions
from curbside.sources.tables import table_path
from curbside.plans.geocode import (
    fuzzy_geocode as fuzzy_plan, resolve_addresses, suggest_addresses, unresolved_addresses as unresolved_plan,
)

# Landmark address used by the single-address proximity jobs.
DEFAULT_SEARCH_ADDRESS = "1 CIVIC CENTER PLAZA"


def load_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed feed into a new occupancy history and read it back."""
    wh = new_warehouse(spark, "load_occupancy")
    pipeline.load_occupancy(tables(spark, folder).feed_events, wh)
    ensure_history(spark, wh.occupancy)
    return read_history(spark, wh.occupancy)


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed week by week, as scheduled loads do, then rewrite the history
    into few files; the history read back."""
    wh = new_warehouse(spark, "compact_history")
    feed, landed = tables(spark, folder).feed_events, F.col("landed_at")
    ensure_history(spark, wh.occupancy)
    weeks = feed.select(F.date_trunc("week", landed).cast("date").alias("week")).distinct().orderBy("week")
    for (week,) in weeks.collect():
        pipeline.load_occupancy(feed.where((landed >= F.lit(week)) & (landed < F.lit(week + timedelta(7)))), wh)
    pipeline.compact(spark, wh)
    return read_history(spark, wh.occupancy)


def inventory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load all inventory pulls into a new table of meter versions."""
    path = new_warehouse(spark, "inventory_history").root
    meter_history.load_pulls(tables(spark, folder).inventory_snapshots, path)
    return meter_history.read_versions(spark, path).drop("last_seen")


def rate_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    return rate_changes.rate_change_effect(inventory_history(spark, folder), history(spark, folder))


def build_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then rebuild inventory and enriched tables; the enriched
    table read back."""
    t = tables(spark, folder)
    wh = new_warehouse(spark, "build_enriched")
    pipeline.load_occupancy(t.feed_events, wh)
    ensure_history(spark, wh.occupancy)
    return pipeline.build_enriched(spark, t.meter_inventory, wh)


def refresh_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled refresh over a new warehouse."""
    t = tables(spark, folder)
    wh = new_warehouse(spark, "refresh")
    return pipeline.refresh(spark, t.feed_events, t.meter_inventory, wh)


def _loads_in_two_parts(spark: SparkSession, folder: str, label: str) -> Iterator[tuple[Warehouse, DataFrame]]:
    """Load the feed in two parts, and after each bring the live enriched table up to
    date: the first run builds it, the second adds to it."""
    t, landed = tables(spark, folder), F.col("landed_at")
    wh = new_warehouse(spark, label)
    ensure_history(spark, wh.occupancy)
    first, last = t.feed_events.agg(F.min(landed), F.max(landed)).first()
    half = F.lit(first + (last - first) / 2 if first else None)
    for part in (landed < half, F.coalesce(landed >= half, F.lit(True))):
        pipeline.load_occupancy(t.feed_events.where(part), wh)
        yield wh, pipeline.incremental_enrich(spark, t.meter_inventory, wh)


def incremental_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The live enriched table after two loads."""
    return [live for _, live in _loads_in_two_parts(spark, folder, "incremental_enrich")][-1]


def profile_date_span(spark: SparkSession, folder: str, first_day: str = "2026-03-08", last_day: str = "2026-03-21") -> DataFrame:
    """Profile a span of dates from the summaries that each load renews."""
    for wh, _ in _loads_in_two_parts(spark, folder, "profile_date_span"):
        date_profiles.renew(spark, pipeline.live_table(spark, wh), wh.date_profiles)
    return date_profiles.profile_span(spark, wh.date_profiles, first_day, last_day)


def read_published_version(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one refresh and serve the newest committed version."""
    t = tables(spark, folder)
    wh = new_warehouse(spark, "published")
    pipeline.refresh(spark, t.feed_events, t.meter_inventory, wh)
    return pipeline.read_enriched_with_version(spark, wh)


def validate_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the enriched table, as counted while the refresh wrote it."""
    return pipeline.published_coverage(spark, warehouse(spark, folder))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the enriched table as it is stored, and write a sample of its
    first ten rows beside it."""
    wh = warehouse(spark, folder)
    stored = versions.read_version(spark, wh.enriched)
    columns, sample = pipeline.profile_table(stored)
    sample.write.parquet(f"{fresh_dir(spark, 'profile')}/sample")
    return columns


def search_spots(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_spots(enriched(spark, folder))


def list_streets(spark: SparkSession, folder: str) -> DataFrame:
    return search.list_streets(enriched(spark, folder))


def spots_near_address(spark: SparkSession, folder: str) -> DataFrame:
    return search.spots_near_address(enriched(spark, folder), tables(spark, folder).address_candidates,
                                     DEFAULT_SEARCH_ADDRESS)


def spots_near_address_current(spark: SparkSession, folder: str) -> DataFrame:
    return search.spots_near_address(enriched(spark, folder), tables(spark, folder).address_candidates,
                                     DEFAULT_SEARCH_ADDRESS, current_only=True)


def sql_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Name the tables and searches in SQL, and call each search once."""
    sql_names.show_tables(spark, warehouse(spark, folder), table_path(folder, "address_candidates"))
    sql_names.create_searches(spark)
    return sql_names.ranked_calls(spark, {"search_spots": "'al', 'VACANT', 5", "list_streets": "",
                                          "spots_near_address": "'1 Civic Center Plaza'"})


def geocode_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return resolve_addresses(t.search_requests, t.address_candidates)


def unresolved_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return unresolved_plan(t.search_requests, t.address_candidates)


def address_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Known addresses at most two typing errors from searched ones that weren't found."""
    t = tables(spark, folder)
    return suggest_addresses(t.search_requests, t.address_candidates)


def current_space_state(spark: SparkSession, folder: str) -> DataFrame:
    return search.current_rows(enriched(spark, folder))


def state_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-15 08:00:00") -> DataFrame:
    h = history(spark, folder).where(F.col("event_timestamp").isNotNull()
                                     & (F.col("event_timestamp") <= utc_instant(as_of)))
    return latest_per_key(h, "spaceid", "event_timestamp") \
        .select("spaceid", "occupancystate", F.col("event_timestamp").alias("since"))


def fuzzy_geocode(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return fuzzy_plan(t.search_requests, t.address_candidates)

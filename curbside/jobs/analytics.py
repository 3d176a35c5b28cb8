"""Jobs for occupancy analytics, feed and inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.jobs.common import enriched, history, inventory, tables
from curbside.operators.spells import state_spells
from curbside.plans import analytics, forecast, reports, staleness, stays
from curbside.plans.search import current_rows


def state_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return state_spells(history(spark, folder))


def occupancy_by_blockface_hour(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.occupancy_by_blockface_hour(history(spark, folder), inventory(spark, folder))


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hour_of_week_profile(occupancy_by_blockface_hour(spark, folder))


def dwell_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dwell_time_stats(history(spark, folder), inventory(spark, folder))


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_dwell_quantiles(history(spark, folder), inventory(spark, folder))


def turnover_by_blockface_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.turnover_by_blockface_day(history(spark, folder), inventory(spark, folder))


def space_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.space_utilization(history(spark, folder), inventory(spark, folder))


def meter_rate_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.meter_rate_compliance(history(spark, folder), tables(spark, folder).meter_inventory)


def occupancy_trend_by_blockface(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.occupancy_trend_by_blockface(occupancy_by_blockface_hour(spark, folder))


def flapping_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.flapping_sensors(history(spark, folder))


def occupancy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.occupancy_rollup(enriched(spark, folder))


def street_availability(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.street_availability(current_rows(enriched(spark, folder)))


def vacancy_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vacancy_heatmap(current_rows(enriched(spark, folder)))


def busiest_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.busiest_sensors(history(spark, folder))


def approx_distinct_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_spaces(enriched(spark, folder))


def approx_heavy_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_heavy_sensors(tables(spark, folder).feed_events)


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_manifest(tables(spark, folder).feed_events)


def feed_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_duplicate_report(tables(spark, folder).feed_events)


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_event_report(tables(spark, folder).feed_events)


def inventory_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_quality(tables(spark, folder).meter_inventory)


def orphan_event_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_event_spaces(history(spark, folder), inventory(spark, folder))


def misplaced_meters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.misplaced_meters(inventory(spark, folder))


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.silent_sensors(history(spark, folder), inventory(spark, folder))


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_gaps(tables(spark, folder).feed_events)


def blockface_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.blockface_directory(inventory(spark, folder))


def parse_blockface(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parse_blockface(inventory(spark, folder))


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_events(tables(spark, folder).feed_events)


def inventory_extract(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_extract(tables(spark, folder).meter_inventory)


def forecast_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_vacancy(occupancy_by_blockface_hour(spark, folder), history(spark, folder),
                                     inventory(spark, folder))


def soon_vacant_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return stays.soon_vacant_spaces(history(spark, folder), inventory(spark, folder))


def stale_state_share(spark: SparkSession, folder: str) -> DataFrame:
    return staleness.stale_state_share(history(spark, folder), tables(spark, folder).feed_events)

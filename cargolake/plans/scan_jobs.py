"""Jobs over the scan feed and the surcharge feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cargolake.operators import events, pricing
from cargolake.plans.context import JobContext
from cargolake.sources.catalog import replace_table_atomically


def parcel_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scan per parcel by event time, merged into the feed's
    current-status table.

    Every folder has a table of its own, so parcels of separate feeds never
    mix.  To merge smaller batches of scans into one table, use
    :func:`upsert_current_status`.
    """
    ctx = JobContext(spark, data_dir)
    feed = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    table = f"{ctx.namespace}.parcel_current_status_{feed}"
    merged = upsert_current_status(spark, table, ctx.table("parcel_events"), f"{ctx.output_root}/versions")
    return merged.drop("received_at")


def upsert_current_status(spark: SparkSession, table: str, new_scans: DataFrame, root: str) -> DataFrame:
    """Upsert a batch of scans into the current-status table ``table`` by
    package_id: a parcel's row changes only when the batch holds a later scan
    (by event_time, then event_id) or an earlier copy of the same one, so late
    old scans never overwrite newer ones and loading the same batch twice
    changes nothing.  The merged version is published in one catalog step (see
    :func:`cargolake.sources.catalog.replace_table_atomically`)."""
    merged = events.latest_copies(new_scans)
    if spark.catalog.tableExists(table):
        merged = events.latest_copies(spark.table(table).unionByName(merged))
    return replace_table_atomically(merged, table, root)


def parcel_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First scan to first delivery scan, per delivered parcel."""
    return events.transit_times(JobContext(spark, data_dir).table("parcel_events"))


def transit_time_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum transit hours per lane."""
    ctx = JobContext(spark, data_dir)
    return events.transit_time_by_lane(ctx.table("parcel_events"), ctx.table("shipment_history"))


def stuck_parcels(spark: SparkSession, data_dir: str, idle_days: int = 7) -> DataFrame:
    """Undelivered parcels idle for more than ``idle_days``."""
    return events.stuck_parcels(JobContext(spark, data_dir).table("parcel_events"), idle_days)


def event_sessions(spark: SparkSession, data_dir: str, gap_hours: float = 48) -> DataFrame:
    """Handling sessions per parcel, split at gaps over ``gap_hours``."""
    scans = JobContext(spark, data_dir).table("parcel_events")
    return events.event_sessions(scans, gap_hours, hot=events.hot_parcels(scans))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans, late scans and worst delay per scan date."""
    return events.late_arrival_report(JobContext(spark, data_dir).table("parcel_events"))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans delivered more than once and whether the copies agree."""
    return events.duplicate_events(JobContext(spark, data_dir).table("parcel_events"))


def event_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded shipment status that differs from the latest scan."""
    ctx = JobContext(spark, data_dir)
    return events.status_mismatches(ctx.table("parcel_events"), ctx.table("shipment_history"))


def events_without_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned parcels with no shipment record."""
    ctx = JobContext(spark, data_dir)
    return events.events_without_shipment(ctx.table("parcel_events"), ctx.table("shipment_history"))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive scans."""
    scans = JobContext(spark, data_dir).table("parcel_events")
    return events.status_transitions(scans, hot=events.hot_parcels(scans))


def leg_transit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between consecutive scans per pair of cities, to see where parcels lose time."""
    scans = JobContext(spark, data_dir).table("parcel_events")
    return events.leg_transit_profile(scans, hot=events.hot_parcels(scans))


def transit_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered parcels that took longer than the target promised for their region."""
    ctx = JobContext(spark, data_dir)
    return events.transit_target_breaches(
        ctx.table("parcel_events"), ctx.table("shipment_history"), ctx.table("sla_targets")
    )


def daily_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels delivered per day and delivery city."""
    return events.daily_deliveries(JobContext(spark, data_dir).table("parcel_events"))


def rolling_7day_delays_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed scans per city and day with a trailing seven-day sum."""
    return events.rolling_delays_by_city(JobContext(spark, data_dir).table("parcel_events"))


def weekly_delay_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of parcels per origin with at least one delayed scan."""
    ctx = JobContext(spark, data_dir)
    return events.weekly_delay_share_by_origin(ctx.table("parcel_events"), ctx.table("shipment_history"))


def lane_weekly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly delay share per lane with the change from the previous week."""
    ctx = JobContext(spark, data_dir)
    return events.lane_weekly_delay_trend(ctx.table("parcel_events"), ctx.table("shipment_history"))


def delivery_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered parcels whose delivery scan city is not their recorded destination."""
    ctx = JobContext(spark, data_dir)
    return events.delivery_city_mismatch(ctx.table("parcel_events"), ctx.table("shipment_history"))


def scanner_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scans and parcels per scanner and scan date."""
    return events.scanner_daily_activity(JobContext(spark, data_dir).table("parcel_events"))


def approx_distinct_parcels_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct parcels and exact scans per scan city."""
    return events.approx_distinct_parcels_by_city(JobContext(spark, data_dir).table("parcel_events"))


def surcharge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective surcharge per region and date with the change from before."""
    return pricing.surcharge_change_log(JobContext(spark, data_dir).table("fuel_rate_updates"))


def surcharge_effective_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of each region's surcharge, written as a history table."""
    ctx = JobContext(spark, data_dir)
    return ctx.write(pricing.surcharge_periods(ctx.table("fuel_rate_updates")), "surcharge_periods")


def _priced_at_first_scan(ctx: JobContext) -> DataFrame:
    periods = pricing.surcharge_periods(ctx.table("fuel_rate_updates"))
    return pricing.price_as_of_first_scan(ctx.table("shipment_history"), ctx.table("parcel_events"), periods)


def asof_invoice_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment row priced at the rate in force at its first scan."""
    return _priced_at_first_scan(JobContext(spark, data_dir))


def weekly_invoice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly invoice totals per region at first-scan rates."""
    return pricing.weekly_invoice_impact(_priced_at_first_scan(JobContext(spark, data_dir)))

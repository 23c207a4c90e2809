"""Jobs over the shipment table and its dimensions (cities, region lists,
fuel rates).  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.operators import cleaning, pricing, quality, regions, reports
from cargolake.plans.context import JobContext
from cargolake.plans.federation import rates_from_catalog
from cargolake.session import checkpoint_root


def delayed_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay report: delayed parcels and mean base cost per origin, busiest first."""
    return reports.delayed_by(JobContext(spark, data_dir).table("shipment_history"), "origin_city")


def delayed_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay report per destination city, busiest first."""
    return reports.delayed_by(JobContext(spark, data_dir).table("shipment_history"), "destination_city")


def origin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, delayed parcels and mean cost per origin over all statuses."""
    return reports.origin_baseline(JobContext(spark, data_dir).table("shipment_history"))


def delay_rate_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, delays, delay share and mean cost per origin-destination lane."""
    return reports.delay_rate_by_lane(JobContext(spark, data_dir).table("shipment_history"))


def top_delayed_lanes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` lanes with most delayed parcels, ranked with a fixed tie order."""
    return reports.top_delayed_lanes(JobContext(spark, data_dir).table("shipment_history"), k)


def cost_per_kg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base cost per kilogram per region over usable rows."""
    return reports.cost_per_kg_by_region(JobContext(spark, data_dir).table("shipment_history"))


def weight_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, delays and mean cost per 10 kg weight band."""
    return reports.weight_band_profile(JobContext(spark, data_dir).table("shipment_history"))


def status_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels per status and their share within each region."""
    return reports.status_mix_by_region(JobContext(spark, data_dir).table("shipment_history"))


def tariff_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose base cost lies outside the published tariff band."""
    return reports.tariff_violations(JobContext(spark, data_dir).table("shipment_history"))


def shipment_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health check: number of rows of the shipment table."""
    return reports.row_count(JobContext(spark, data_dir).table("shipment_history"))


def _lines(ctx: JobContext, rates_table: str | None, *extra: str) -> DataFrame:
    """Invoice lines at the rates that ``rates_table`` (``catalog.schema.table`` of
    an attached database) holds now, or at those of the data folder."""
    rates = rates_from_catalog(ctx.spark, *rates_table.split(".", 1)) if rates_table else ctx.table("fuel_index")
    return pricing.invoice_lines(ctx.table("shipment_history"), rates, extra)


def invoice_lines(spark: SparkSession, data_dir: str, rates_table: str | None = None) -> DataFrame:
    """Every parcel's base rate, surcharge and invoice total."""
    return _lines(JobContext(spark, data_dir), rates_table)


def invoice_by_region(spark: SparkSession, data_dir: str, rates_table: str | None = None) -> DataFrame:
    """Parcels billed and base, surcharge and invoice totals per region."""
    return pricing.invoice_totals(_lines(JobContext(spark, data_dir), rates_table), "region", count_name="shipments")


def invoice_by_origin(spark: SparkSession, data_dir: str, rates_table: str | None = None) -> DataFrame:
    """Invoice lines and totals per origin city."""
    return pricing.invoice_totals(_lines(JobContext(spark, data_dir), rates_table, "origin_city"), "origin_city")


def invoice_by_status(spark: SparkSession, data_dir: str, rates_table: str | None = None) -> DataFrame:
    """Invoice lines and totals per parcel status, as written."""
    return pricing.invoice_totals(_lines(JobContext(spark, data_dir), rates_table, "status"), "status")


def surcharge_what_if(
    spark: SparkSession, data_dir: str, delta: float = 0.50, rates_table: str | None = None
) -> DataFrame:
    """Invoice totals per region now and with every surcharge raised by ``delta``."""
    return pricing.surcharge_what_if(_lines(JobContext(spark, data_dir), rates_table), delta)


def invoice_run(spark: SparkSession, data_dir: str, rates_table: str | None = None) -> DataFrame:
    """Bill all shipments and account for each: billed, or left out and why.

    Writes the lines to the table ``invoice_lines`` and the shipments left out,
    with the reason, to ``uninvoiced_shipments``.
    """
    ctx = JobContext(spark, data_dir)
    shipments = ctx.table("shipment_history")
    rates = rates_from_catalog(spark, *rates_table.split(".", 1)) if rates_table else ctx.table("fuel_index")
    # The run bills and accounts at the same rates, even if the database changes meanwhile.
    checkpoint_root(spark)
    rates = rates.checkpoint()
    ctx.write(pricing.invoice_lines(shipments, rates), "invoice_lines")
    outcomes = pricing.invoice_outcomes(shipments, rates)
    left_out = outcomes.where(F.col("outcome") != pricing.BILLED).select(*shipments.columns, "outcome")
    ctx.write(left_out, "uninvoiced_shipments")
    return pricing.invoice_account(outcomes)


def rate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with more than one surcharge row."""
    return pricing.rate_key_problems(JobContext(spark, data_dir).table("fuel_index"))


def _region_map(ctx: JobContext) -> DataFrame:
    return regions.build_region_map(ctx.table("cities"), ctx.table("region_members"))


def region_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city-to-region dimension and write it as a table."""
    ctx = JobContext(spark, data_dir)
    return ctx.write(_region_map(ctx), "city_region")


def region_map_validation(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cities listed under several regions and listed names that are not known."""
    ctx = JobContext(spark, data_dir)
    return regions.region_list_problems(ctx.table("cities"), ctx.table("region_members"), strict=strict)


def region_assignment(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Region of each shipment's destination from the mapping, flagging unknown cities."""
    ctx = JobContext(spark, data_dir)
    return regions.assign_regions(ctx.table("shipment_history"), _region_map(ctx), strict=strict)


def unknown_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names used by shipments that no known city has, per role."""
    ctx = JobContext(spark, data_dir)
    return regions.unknown_cities(ctx.table("shipment_history"), ctx.table("cities"))


def region_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels and delays per (origin region, destination region)."""
    ctx = JobContext(spark, data_dir)
    return regions.region_flows(ctx.table("shipment_history"), _region_map(ctx))


def origin_rank_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin cities ranked by volume within their region."""
    ctx = JobContext(spark, data_dir)
    return regions.origin_rank_within_region(ctx.table("shipment_history"), _region_map(ctx))


def shipment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact repeated rows and write the de-duplicated table."""
    ctx = JobContext(spark, data_dir)
    return ctx.write(quality.dedup_rows(ctx.table("shipment_history")), "shipment_history_dedup")


def duplicate_package_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package ids on several rows, with versions and statuses."""
    return quality.duplicate_packages(JobContext(spark, data_dir).table("shipment_history"))


def shipment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per named data-quality check, written as a table."""
    ctx = JobContext(spark, data_dir)
    report = quality.quality_report(ctx.table("shipment_history"), _region_map(ctx))
    return ctx.write(report, "shipment_quality_report")


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city names matched to known cities by normal form."""
    ctx = JobContext(spark, data_dir)
    raw = quality.raw_city_names(ctx.table("shipment_history"), ctx.table("parcel_events"))
    return quality.city_name_matches(raw, ctx.table("cities"))


def clean_shipment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per parcel, written as ``clean_shipments``; rows that can't be
    cleaned go to ``shipment_quarantine`` as they came, with the reason."""
    ctx = JobContext(spark, data_dir)
    checkpoint_root(spark)
    repaired = cleaning.repair_rows(ctx.table("shipment_history"), ctx.table("cities"), _region_map(ctx))
    parcels = cleaning.clean_parcels(repaired).checkpoint()
    ctx.write(cleaning.quarantine(repaired, parcels), "shipment_quarantine")
    return ctx.write(parcels.where(F.col("clean").isNotNull()).select("clean.*"), "clean_shipments")

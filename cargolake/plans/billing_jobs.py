"""Jobs over invoices: corrections, totals and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.operators import billing, forecast, pricing
from cargolake.plans.context import JobContext
from cargolake.session import checkpoint_root


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and debit notes for delivered parcels whose surcharge was restated after billing."""
    ctx = JobContext(spark, data_dir)
    updates = ctx.table("fuel_rate_updates")
    billed = billing.bill_deliveries(billing.deliveries(ctx.table("parcel_events")), ctx.table("shipment_history"), updates)
    return billing.invoice_corrections(billed.where("reason IS NULL"), pricing.surcharge_periods(updates))


def invoice_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice totals overall, by region, status and week, and by region with
    each of the other two, in one pass."""
    ctx = JobContext(spark, data_dir)
    periods = pricing.surcharge_periods(ctx.table("fuel_rate_updates"))
    priced = pricing.price_as_of_first_scan(ctx.table("shipment_history"), ctx.table("parcel_events"), periods, ("status",))
    return billing.invoice_totals_by_level(priced)


def regional_invoice_forecast(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Each region's invoice total in the coming ``horizon`` weeks, with the error
    that such forecasts had so far."""
    ctx = JobContext(spark, data_dir)
    checkpoint_root(spark)
    updates = ctx.table("fuel_rate_updates")
    priced = pricing.price_as_of_first_scan(ctx.table("shipment_history"), ctx.table("parcel_events"), pricing.surcharge_periods(updates))
    return forecast.invoice_forecast(forecast.weekly_volumes(priced), updates, horizon)

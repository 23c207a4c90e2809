"""Jobs over the city network: routes, hubs and silent scanners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.operators import events, network, outages
from cargolake.plans.context import JobContext
from cargolake.session import checkpoint_root


def _legs(ctx: JobContext) -> DataFrame:
    checkpoint_root(ctx.spark)
    scans = ctx.table("parcel_events")
    return network.city_legs(scans, ctx.table("cities"), hot=events.hot_parcels(scans))


def fastest_route_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane's fastest way through the network, over other cities where that is quicker."""
    ctx = JobContext(spark, data_dir)
    legs = _legs(ctx)
    return network.fastest_route_by_lane(legs, network.shipment_lanes(ctx.table("shipment_history"), ctx.table("cities")))


def hub_importance(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """How much of the parcel flow reaches each city, directly or through others."""
    return network.hub_importance(_legs(JobContext(spark, data_dir)), damping)


def frequent_parcel_routes(spark: SparkSession, data_dir: str, min_share: float = 0.0005) -> DataFrame:
    """Chains of cities that at least ``min_share`` of all parcels pass in this order."""
    ctx = JobContext(spark, data_dir)
    checkpoint_root(spark)
    return network.frequent_routes(ctx.table("parcel_events"), ctx.table("cities"), min_share)


def scan_outages_by_city(spark: SparkSession, data_dir: str, min_expected: float = 10) -> DataFrame:
    """Hours without scans in a city although at least ``min_expected`` were to be expected."""
    ctx = JobContext(spark, data_dir)
    checkpoint_root(spark)
    return outages.silences(outages.hourly_scans(ctx.table("parcel_events"), ctx.table("cities")), min_expected)

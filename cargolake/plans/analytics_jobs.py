"""Approximate statistics, sampling, the lane network, models, generation and
file export, as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.operators import approx, graph, models, regions, synth
from cargolake.plans.context import JobContext
from cargolake.session import checkpoint_root
from cargolake.sources import files


def approx_cost_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of base cost per region."""
    return approx.approx_cost_quantiles(JobContext(spark, data_dir).table("shipment_history"))


def approx_top_lanes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Lanes carrying at least ``share`` of all parcels."""
    return approx.heavy_lanes(JobContext(spark, data_dir).table("shipment_history"), share)


def stratified_shipment_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    fractions: dict[str, float] | None = None,
    default_fraction: float = 0.01,
) -> DataFrame:
    """Reproducible per-region Bernoulli sample of shipment rows."""
    rows = JobContext(spark, data_dir).table("shipment_history")
    sample = approx.stratified_sample(
        rows, approx.file_row_key(), seed, fractions, default_fraction, null_fraction=default_fraction
    )
    return sample.select(*rows.columns)


def lane_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the network of lanes actually used."""
    return graph.connected_components(JobContext(spark, data_dir).table("shipment_history"))


def lane_hop_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Fewest lane hops from ``source`` (default: busiest origin) to each city."""
    return graph.hop_distances(JobContext(spark, data_dir).table("shipment_history"), source)


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares tariff line per region."""
    return models.tariff_fit(JobContext(spark, data_dir).table("shipment_history"))


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the delay-risk model on all shipments and score every row."""
    rows = JobContext(spark, data_dir).table("shipment_history")
    return models.score_delay_risk(models.train_delay_model(rows), rows)


def transit_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the transit-time model on delivered parcels and forecast every lane.

    The rows are kept by a checkpoint, since every stage of the model reads them."""
    ctx = JobContext(spark, data_dir)
    checkpoint_root(spark)
    rows = models.transit_training_rows(ctx.table("parcel_events"), ctx.table("shipment_history")).checkpoint()
    return models.forecast_transit(models.train_transit_model(rows), rows)


def shipment_generation(spark: SparkSession, data_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Generate ``n`` synthetic shipments (default: as many rows as the stored
    shipment table), export them as CSV and Parquet and return the Parquet
    export read back."""
    ctx = JobContext(spark, data_dir)
    if n is None:
        n = ctx.table("shipment_history").count()
    region_map = regions.build_region_map(ctx.table("cities"), ctx.table("region_members"))
    generated = synth.generate_shipments(spark, region_map, n, seed)
    written = files.export_shipments(generated, f"{ctx.output_root}/generated_shipments", "both")
    return files.read_shipment_parquet(spark, written["parquet"])


def shipment_file_export(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Export the shipment table (CSV by default) and return the export read back."""
    ctx = JobContext(spark, data_dir)
    written = files.export_shipments(ctx.table("shipment_history"), f"{ctx.output_root}/shipment_export", fmt)
    if "csv" in written:
        return files.read_shipment_csv(spark, written["csv"])
    return files.read_shipment_parquet(spark, written["parquet"])

"""Delay, lane and cost reports over the shipment table.

Every report is a single aggregation: Spark aggregates partially inside each
scan task and shuffles only one row per group and task, so a hub city that
holds a tenth of all parcels costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.columns import DELAYED

# Usable weights, in kilograms, for cost-per-kg, bands and tariff checks.
MIN_WEIGHT_KG = 0.25
MAX_WEIGHT_KG = 75.0


def _is_delayed() -> F.Column:
    return F.col("status") == F.lit(DELAYED)


def delayed_by(shipments: DataFrame, city_column: str) -> DataFrame:
    """Delayed parcels per city: (city, volume, avg_cost), busiest first.

    Only rows whose status is exactly 'Delayed' count; a null cost still counts
    in ``volume`` and is skipped by the mean.  Ties sort by name, null last.
    """
    return (
        shipments.where(_is_delayed())
        .groupBy(city_column)
        .agg(F.count(F.lit(1)).alias("volume"), F.avg("shipping_cost").alias("avg_cost"))
        .orderBy(F.desc("volume"), F.asc_nulls_last(city_column))
    )


def origin_baseline(shipments: DataFrame) -> DataFrame:
    """Volume, delayed parcels and mean cost per origin over all statuses."""
    return shipments.groupBy("origin_city").agg(
        F.count(F.lit(1)).alias("volume"),
        F.count_if(_is_delayed()).alias("delayed"),
        F.avg("shipping_cost").alias("avg_cost"),
    )


def delay_rate_by_lane(shipments: DataFrame) -> DataFrame:
    """Volume, delays, delay share and mean cost per (origin, destination)."""
    return (
        shipments.groupBy("origin_city", "destination_city")
        .agg(
            F.count(F.lit(1)).alias("volume"),
            F.count_if(_is_delayed()).alias("delayed"),
            F.avg("shipping_cost").alias("avg_cost"),
        )
        .select(
            "origin_city",
            "destination_city",
            "volume",
            "delayed",
            (F.col("delayed") / F.col("volume")).alias("delay_share"),
            "avg_cost",
        )
    )


def top_delayed_lanes(shipments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lanes with most delayed parcels; ties by origin, destination.

    The limit is planned as a top-k (each task keeps its best ``k``), and the
    rank is numbered over those ``k`` rows only.
    """
    order = [F.desc("delayed"), F.asc("origin_city"), F.asc("destination_city")]
    top = (
        shipments.where(
            _is_delayed() & F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull()
        )
        .groupBy("origin_city", "destination_city")
        .agg(F.count(F.lit(1)).alias("delayed"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "origin_city",
        "destination_city",
        "delayed",
    )


def _usable_weight_and_cost() -> F.Column:
    return (
        F.col("shipping_cost").isNotNull()
        & (F.col("shipping_cost") >= 0)
        & F.col("weight_kg").between(MIN_WEIGHT_KG, MAX_WEIGHT_KG)
    )


def cost_per_kg_by_region(shipments: DataFrame) -> DataFrame:
    """Cost per kilogram per region over rows with usable weight and cost."""
    return (
        shipments.where(_usable_weight_and_cost())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.sum("shipping_cost").alias("total_cost"),
            F.sum("weight_kg").alias("total_weight"),
        )
        .withColumn("cost_per_kg", F.col("total_cost") / F.col("total_weight"))
    )


def weight_band_profile(shipments: DataFrame, band_kg: int = 10) -> DataFrame:
    """Volume, delays and mean cost per weight band (null for unusable weights)."""
    band = F.when(
        F.col("weight_kg").between(MIN_WEIGHT_KG, MAX_WEIGHT_KG),
        (F.floor(F.col("weight_kg") / band_kg) * band_kg).cast("int"),
    )
    return (
        shipments.withColumn("band_start_kg", band)
        .groupBy("band_start_kg")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.count_if(_is_delayed()).alias("delayed"),
            F.avg("shipping_cost").alias("avg_cost"),
        )
    )


def status_mix_by_region(shipments: DataFrame) -> DataFrame:
    """Parcels per (region, status) and their share of the region.

    The share's denominator is a window over the already aggregated counts, so
    it only moves a handful of rows per region.
    """
    counts = shipments.groupBy("region", "status").agg(F.count(F.lit(1)).alias("parcels"))
    total = F.sum("parcels").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("parcels") / total)


def tariff_violations(
    shipments: DataFrame, fixed_fee: float = 4.50, per_kg: float = 0.85, variable_max: float = 120.0,
    margin: float = 0.005,
) -> DataFrame:
    """Rows whose cost lies outside the tariff band for their weight.

    The band is ``fixed_fee + per_kg * weight`` plus a variable part between 0
    and ``variable_max``; ``margin`` absorbs rounding to cents.
    """
    lo = F.lit(fixed_fee) + F.lit(per_kg) * F.col("weight_kg")
    hi = F.lit(fixed_fee + variable_max) + F.lit(per_kg) * F.col("weight_kg")
    return (
        shipments.where(F.col("weight_kg").isNotNull() & F.col("shipping_cost").isNotNull())
        .select("package_id", "weight_kg", "shipping_cost", lo.alias("expected_min"), hi.alias("expected_max"))
        .where(
            (F.col("shipping_cost") < F.col("expected_min") - F.lit(margin))
            | (F.col("shipping_cost") > F.col("expected_max") + F.lit(margin))
        )
    )


def row_count(df: DataFrame) -> DataFrame:
    """Health check: a one-row frame holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def cluster_smoke_check(spark, start: int = 1, end: int = 10) -> int:
    """Run a tiny distributed job (count of ``range(start, end)``) and return
    its result, to confirm that executors accept and finish work."""
    return spark.range(start, end).count()


DELAYED_BY_ORIGIN_SQL = """
SELECT origin_city, count(*) AS volume, avg(shipping_cost) AS avg_cost
FROM shipment_history WHERE status = 'Delayed'
GROUP BY origin_city ORDER BY volume DESC, origin_city ASC NULLS LAST
"""

DELAYED_BY_DESTINATION_SQL = """
SELECT destination_city, count(*) AS volume, avg(shipping_cost) AS avg_cost
FROM shipment_history WHERE status = 'Delayed'
GROUP BY destination_city ORDER BY volume DESC, destination_city ASC NULLS LAST
"""

ORIGIN_BASELINE_SQL = """
SELECT origin_city, count(*) AS volume,
       count(*) FILTER (WHERE status = 'Delayed') AS delayed, avg(shipping_cost) AS avg_cost
FROM shipment_history GROUP BY origin_city
"""

DELAY_RATE_BY_LANE_SQL = """
SELECT origin_city, destination_city, count(*) AS volume,
       count(*) FILTER (WHERE status = 'Delayed') AS delayed,
       (count(*) FILTER (WHERE status = 'Delayed'))::DOUBLE / count(*) AS delay_share,
       avg(shipping_cost) AS avg_cost
FROM shipment_history GROUP BY origin_city, destination_city
"""

TOP_DELAYED_LANES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY delayed DESC, origin_city, destination_city) AS INTEGER) AS rank,
       origin_city, destination_city, delayed
FROM (
  SELECT origin_city, destination_city, count(*) AS delayed FROM shipment_history
  WHERE status = 'Delayed' AND origin_city IS NOT NULL AND destination_city IS NOT NULL
  GROUP BY 1, 2
)
ORDER BY rank LIMIT 10
"""

COST_PER_KG_BY_REGION_SQL = """
SELECT region, count(*) AS parcels, sum(shipping_cost) AS total_cost, sum(weight_kg) AS total_weight,
       sum(shipping_cost) / sum(weight_kg) AS cost_per_kg
FROM shipment_history
WHERE shipping_cost IS NOT NULL AND shipping_cost >= 0 AND weight_kg BETWEEN 0.25 AND 75
GROUP BY region
"""

WEIGHT_BAND_PROFILE_SQL = """
SELECT CASE WHEN weight_kg BETWEEN 0.25 AND 75 THEN CAST(10 * floor(weight_kg / 10) AS INTEGER) END AS band_start_kg,
       count(*) AS parcels, count(*) FILTER (WHERE status = 'Delayed') AS delayed,
       avg(shipping_cost) AS avg_cost
FROM shipment_history GROUP BY 1
"""

STATUS_MIX_BY_REGION_SQL = """
SELECT region, status, count(*) AS parcels,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY region) AS share
FROM shipment_history GROUP BY region, status
"""

TARIFF_VIOLATION_REPORT_SQL = """
SELECT package_id, weight_kg, shipping_cost,
       4.50 + 0.85 * weight_kg AS expected_min, 124.50 + 0.85 * weight_kg AS expected_max
FROM shipment_history
WHERE weight_kg IS NOT NULL AND shipping_cost IS NOT NULL
  AND (shipping_cost < 4.50 + 0.85 * weight_kg - 0.005 OR shipping_cost > 124.50 + 0.85 * weight_kg + 0.005)
"""

SHIPMENT_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM shipment_history"

"""Approximate statistics and sampling over the shipment table.

Sketches (HyperLogLog++, quantile summaries) merge across tasks, so each task
ships one small summary per group however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative accuracy parameter of the quantile summaries: rank error 1/10000.
QUANTILE_ACCURACY = 10_000


def approx_cost_quantiles(shipments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate p50, p90 and p99 of cost per region.

    ``percentile_approx`` returns values taken from the data whose rank is
    within ``1/accuracy`` of the target.
    """
    q = F.percentile_approx("shipping_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        shipments.where(F.col("shipping_cost").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("parcels"), q.alias("q"))
        .select(
            "region",
            "parcels",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_lanes(shipments: DataFrame, share: float = 0.01) -> DataFrame:
    """Lanes carrying at least ``share`` of all rows with both cities set.

    Lane counts are partial aggregates per task, so the shuffle carries at
    most one row per lane and task; the counts are exact, which meets any
    error bound.  The total is a scalar subquery over the same rows.
    """
    lanes = shipments.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
    total = lanes.select(F.count(F.lit(1))).scalar()
    return (
        lanes.groupBy("origin_city", "destination_city")
        .agg(F.count(F.lit(1)).alias("parcels_est"))
        .where(F.col("parcels_est") >= F.lit(share) * total)
    )


def uniform_unit(seed: int, key: Column) -> Column:
    """A value in [0, 1) that is a pure function of (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / F.lit(float(1 << 53))


def file_row_key() -> Column:
    """Identity of a row within its source files: file name and row position.

    It is the same however the files are split into partitions, and copies of
    one row in different positions get different keys.
    """
    return F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))


def stratified_sample(
    df: DataFrame,
    row_key: Column,
    seed: int,
    fractions: dict[str, float] | None = None,
    default_fraction: float = 0.01,
    null_fraction: float | None = None,
) -> DataFrame:
    """Keep each row independently with its region's fraction.

    The keep decision hashes (seed, row key), so the same seed and input give
    the same sample at any partition count, and no row leaves its task.
    """
    fractions = fractions or {}
    frac = F.lit(default_fraction)
    if fractions:
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        frac = F.coalesce(F.try_element_at(mapping, F.col("region")), F.lit(default_fraction))
    if null_fraction is not None:
        frac = F.when(F.col("region").isNull(), F.lit(null_fraction)).otherwise(frac)
    return df.where(uniform_unit(seed, row_key) < frac)

"""Reproducible synthetic shipment tables at any size.

Each row is a pure function of (seed, row number): the random draws are
64-bit hashes of the seed, the row number and the draw index.  Rows therefore
do not depend on partitioning or task order, generation never shuffles the
shipment rows, and any slice of the table can be regenerated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.functions.columns import STATUSES
from cargolake.operators.joins import bounded_broadcast
from cargolake.schemas import SHIPMENT_COLUMNS

# Published tariff: a fixed fee, a rate per kilogram and a variable part
# drawn uniformly between 0 and 120, in euros.
FIXED_FEE = 4.50
PER_KG = 0.85
VARIABLE_MAX = 120.0
# Weight range in hundredths of a kilogram: 0.25 kg to 75.00 kg.
MIN_WEIGHT_CENTI_KG = 25
MAX_WEIGHT_CENTI_KG = 7500


def draw(seed: int, row: Column, k: int) -> Column:
    """The ``k``-th 64-bit draw of a row."""
    return F.xxhash64(F.lit(seed), row, F.lit(k))


def uniform_index(seed: int, row: Column, k: int, n: Column | int) -> Column:
    """A draw mapped uniformly onto 0 .. n-1."""
    return F.pmod(draw(seed, row, k), n if isinstance(n, Column) else F.lit(n))


def package_ids(row: Column) -> Column:
    """'PKG-' and the row number, zero-padded to at least 6 digits (never cut)."""
    return F.format_string("PKG-%06d", row)


def indexed_cities(region_map: DataFrame) -> DataFrame:
    """Distinct known city names numbered 0..m-1 in name order, with their
    regions (a name's region does not depend on which city row carries it).

    The numbering window runs on the city dimension only (one row per known
    name), never on shipment rows.
    """
    names = region_map.select("city", "region").distinct()
    return names.select((F.row_number().over(Window.orderBy("city")) - 1).alias("city_idx"), "city", "region")


def generate_shipments(
    spark: SparkSession, region_map: DataFrame, n: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """``n`` shipment rows (package numbers 1..n) with the seven columns.

    Origin is uniform over the known city names; destination is uniform over
    the others (an index shift by 1..m-1, so it never equals the origin); the
    region is the destination's.  Status is one of three, weight is uniform on
    0.25..75.00 kg in 0.01 steps and cost is the tariff with a uniform 0..120
    variable part, rounded half up to cents.
    """
    cities = indexed_cities(region_map)
    m = cities.count()
    if m < 2:
        raise ValueError("generation needs at least two known cities")
    lookup = bounded_broadcast(cities)
    rows = spark.range(1, n + 1, 1, partitions) if partitions else spark.range(1, n + 1)
    i = F.col("id")
    origin_idx = uniform_index(seed, i, 0, m)
    dest_idx = F.pmod(origin_idx + 1 + uniform_index(seed, i, 1, m - 1), F.lit(m))
    weight_centi = F.lit(MIN_WEIGHT_CENTI_KG) + uniform_index(
        seed, i, 2, MAX_WEIGHT_CENTI_KG - MIN_WEIGHT_CENTI_KG + 1
    )
    # Cost in 1/10000 euro: fee + per-kg rate * weight + variable part, then
    # rounded half up to whole cents.
    variable = uniform_index(seed, i, 3, int(VARIABLE_MAX * 10_000) + 1)
    cost_ten_thousandths = F.lit(int(FIXED_FEE * 10_000)) + F.lit(int(PER_KG * 100)) * weight_centi + variable
    cost_cents = F.floor((cost_ten_thousandths + F.lit(50)) / F.lit(100))
    status_idx = (uniform_index(seed, i, 4, len(STATUSES)) + 1).cast("int")
    status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), status_idx)
    base = rows.select(
        i.alias("row_no"),
        origin_idx.alias("origin_idx"),
        dest_idx.alias("dest_idx"),
        status.alias("status"),
        (weight_centi / F.lit(100.0)).alias("weight_kg"),
        (cost_cents / F.lit(100.0)).alias("shipping_cost"),
    )
    origin = lookup.select(F.col("city_idx").alias("origin_idx"), F.col("city").alias("origin_city"))
    dest = lookup.select(
        F.col("city_idx").alias("dest_idx"), F.col("city").alias("destination_city"), "region"
    )
    return (
        base.join(origin, "origin_idx", "inner")
        .join(dest, "dest_idx", "inner")
        .select(package_ids(F.col("row_no")).alias("package_id"), *SHIPMENT_COLUMNS[1:])
    )


def cyclic_shipments(spark: SparkSession, regions: list[str], n: int = 1000) -> DataFrame:
    """The round-robin table: ``PKG-<i>``, region ``regions[i % len]`` and cost
    ``10 + i % 50`` for i in 0..n-1."""
    i = F.col("id")
    return spark.range(0, n).select(
        F.concat(F.lit("PKG-"), i.cast("string")).alias("package_id"),
        F.get(F.array(*[F.lit(r) for r in regions]), F.pmod(i, F.lit(len(regions))).cast("int")).alias("region"),
        (F.lit(10) + F.pmod(i, F.lit(50))).alias("shipping_cost"),
    )

"""The clean shipment table: repaired rows, one per parcel, and a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.functions.columns import STATUSES
from cargolake.operators.joins import bounded_broadcast
from cargolake.operators.quality import city_name_matches
from cargolake.operators.regions import city_lookup
from cargolake.operators.reports import MAX_WEIGHT_KG, MIN_WEIGHT_KG
from cargolake.schemas import SHIPMENT_COLUMNS

# Why a row is quarantined, in the order they are tested.
BAD_ORIGIN, BAD_DESTINATION, SAME_CITY = "bad_origin", "bad_destination", "same_city"
BAD_STATUS, BAD_WEIGHT, BAD_COST = "bad_status", "bad_weight", "bad_cost"
CONFLICTING_COPIES = "conflicting_copies"


def known_names(df: DataFrame, columns: list[str], known: DataFrame) -> DataFrame:
    """``df`` with the names in ``columns`` replaced by the one in ``known``
    (column ``city``) they stand for, or null; ignores case, surrounding white
    space and Unicode normal form.

    Distinct names are few, so they are matched by themselves and broadcast.
    """
    raw = df.select(F.explode(F.array(*columns)).alias("raw_city")).distinct()
    matches = bounded_broadcast(city_name_matches(raw, known).where("city IS NOT NULL").select("raw_city", "city"))
    for column in columns:
        found = matches.select(F.col("raw_city").alias(column), F.col("city").alias("_known"))
        df = df.join(found, column, "left").drop(column).withColumnRenamed("_known", column)
    return df


def repair_rows(shipments: DataFrame, cities: DataFrame, region_map: DataFrame) -> DataFrame:
    """Every row as it came (struct ``given``), repaired (struct ``clean``), and
    the ``reason`` why it can't be used (null if it can)."""
    rows = shipments.select(F.struct(*SHIPMENT_COLUMNS).alias("given"), *SHIPMENT_COLUMNS).drop("region")
    statuses = shipments.sparkSession.createDataFrame([(s,) for s in STATUSES], "city string")
    rows = known_names(known_names(rows, ["origin_city", "destination_city"], cities), ["status"], statuses)
    regions = city_lookup(region_map).withColumnRenamed("city", "destination_city")
    rows = rows.join(bounded_broadcast(regions), "destination_city", "left")
    reason = (
        F.when(F.col("origin_city").isNull(), BAD_ORIGIN)
        .when(F.col("destination_city").isNull(), BAD_DESTINATION)
        .when(F.col("origin_city") == F.col("destination_city"), SAME_CITY)
        .when(F.col("status").isNull(), BAD_STATUS)
        .when(_outside(F.col("weight_kg"), MIN_WEIGHT_KG, MAX_WEIGHT_KG), BAD_WEIGHT)
        .when(F.col("shipping_cost").isNull() | (F.col("shipping_cost") < 0), BAD_COST)
    )
    return rows.select("package_id", "given", F.struct(*SHIPMENT_COLUMNS).alias("clean"), reason.alias("reason"))


def _outside(value: Column, low: float, high: float) -> Column:
    return value.isNull() | ~value.between(low, high)


def clean_parcels(repaired: DataFrame) -> DataFrame:
    """Per parcel with usable rows: its ``clean`` row, null if they contradict
    each other.  Two ends of an order tell whether all rows are equal, so a
    parcel with very many rows is compared inside each task."""
    usable = repaired.where(F.col("reason").isNull())
    ends = usable.groupBy("package_id").agg(F.min("clean").alias("low"), F.max("clean").alias("high"))
    return ends.select("package_id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("clean"))


def quarantine(repaired: DataFrame, parcels: DataFrame) -> DataFrame:
    """Rejected rows as they came, with the reason."""
    conflicting = bounded_broadcast(parcels.where(F.col("clean").isNull()).select("package_id"))
    usable = repaired.where(F.col("reason").isNull()).join(conflicting, "package_id", "left_semi")
    rejected = repaired.where(F.col("reason").isNotNull()).unionByName(usable)
    return rejected.select("given.*", F.coalesce("reason", F.lit(CONFLICTING_COPIES)).alias("reason"))


CLEAN_SHIPMENT_TABLE_SQL = """
WITH known AS (SELECT city, lower(trim(nfc_normalize(city))) AS norm FROM (SELECT DISTINCT city FROM cities)),
single AS (SELECT norm, min(city) AS city FROM known GROUP BY norm HAVING count(*) = 1),
raw AS (SELECT DISTINCT unnest([origin_city, destination_city]) AS name FROM shipment_history),
names AS (
  SELECT name, coalesce(k.city, s.city) AS city FROM raw LEFT JOIN known k ON k.city = name
  LEFT JOIN single s ON s.norm = lower(trim(nfc_normalize(name))) WHERE name IS NOT NULL
),
rows AS (
  SELECT package_id, o.city AS origin_city, d.city AS destination_city,
         CASE WHEN EXISTS (SELECT 1 FROM region_members m WHERE m.city = d.city AND m.region = 'EU_WEST') THEN 'EU_WEST'
              WHEN EXISTS (SELECT 1 FROM region_members m WHERE m.city = d.city AND m.region = 'EU_SOUTH') THEN 'EU_SOUTH'
              ELSE 'EU_NORTH' END AS region,
         CASE lower(trim(status)) WHEN 'delivered' THEN 'Delivered' WHEN 'in-transit' THEN 'In-Transit'
                                  WHEN 'delayed' THEN 'Delayed' END AS status, weight_kg, shipping_cost
  FROM shipment_history JOIN names o ON o.name = origin_city JOIN names d ON d.name = destination_city
),
usable AS (
  SELECT DISTINCT * FROM rows
  WHERE origin_city <> destination_city AND status IS NOT NULL AND weight_kg BETWEEN 0.25 AND 75 AND shipping_cost >= 0
)
SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY package_id) = 1
"""

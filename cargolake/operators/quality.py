"""Shipment-table hygiene: de-duplication, duplicate ids, quality checks and
city-name clean-up.

Duplicate handling always groups identical rows first.  That step is a
partially aggregated ``GROUP BY`` over all columns, so even if one group of
copies held a third of the table each task would ship a single row for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.functions.columns import STATUSES, row_hashes
from cargolake.functions.names import normal_form_udf
from cargolake.operators.joins import bounded_broadcast
from cargolake.operators.regions import city_lookup
from cargolake.operators.reports import MAX_WEIGHT_KG, MIN_WEIGHT_KG
from cargolake.schemas import SHIPMENT_COLUMNS


def dedup_rows(shipments: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, nulls equal)."""
    return shipments.select(*SHIPMENT_COLUMNS).distinct()


def row_versions(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with the number of copies of each (``n``)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))


def duplicate_packages(shipments: DataFrame) -> DataFrame:
    """Package ids on two or more rows: rows, distinct versions, statuses."""
    return (
        row_versions(shipments.select(*SHIPMENT_COLUMNS))
        .groupBy("package_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("rows") >= 2)
    )


QUALITY_CHECKS = [
    "repeated_row",
    "conflicting_id",
    "null_origin",
    "null_destination",
    "unknown_city",
    "same_city",
    "bad_status",
    "bad_weight",
    "bad_cost",
    "null_region",
    "region_mismatch",
]


def quality_report(shipments: DataFrame, region_map: DataFrame) -> DataFrame:
    """(check, failing_rows) for the eleven named checks, all always present.

    The checks of single rows are one aggregate on the scan.  Only the two
    duplicate checks shuffle, and they move package ids and row hashes.
    """
    hashed = shipments.select("package_id", *row_hashes(SHIPMENT_COLUMNS))
    versions = hashed.groupBy("package_id", "hash_a", "hash_b").agg(F.count(F.lit(1)).alias("n"))
    lookup = bounded_broadcast(city_lookup(region_map))
    origin = lookup.select(F.col("city").alias("origin_city"), F.lit(True).alias("origin_known"))
    dest = lookup.select(F.col("city").alias("destination_city"), F.col("region").alias("dest_region"))
    rows = shipments.join(origin, "origin_city", "left").join(dest, "destination_city", "left")
    o, d = F.col("origin_city"), F.col("destination_city")
    unknown = (o.isNotNull() & F.col("origin_known").isNull()) | (d.isNotNull() & F.col("dest_region").isNull())
    checks = {
        "null_origin": o.isNull(),
        "null_destination": d.isNull(),
        "unknown_city": unknown,
        "same_city": o == d,
        "bad_status": F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
        "bad_weight": F.col("weight_kg").isNull() | ~F.col("weight_kg").between(MIN_WEIGHT_KG, MAX_WEIGHT_KG),
        "bad_cost": F.col("shipping_cost").isNull() | (F.col("shipping_cost") < 0),
        "null_region": F.col("region").isNull(),
        "region_mismatch": F.col("region").isNotNull()
        & F.col("dest_region").isNotNull()
        & (F.col("region") != F.col("dest_region")),
    }
    row_counts = rows.agg(
        *[F.count_if(c).alias(k) for k, c in checks.items()]
    )
    per_id = versions.groupBy("package_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    dup_counts = per_id.agg(
        F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("versions") >= 2, F.col("rows"))), F.lit(0)).alias("conflicting_id"),
    )

    def unpivot(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failing_rows")) for n in names]
                )
            ).alias("c")
        ).select("c.check", "c.failing_rows")

    return unpivot(dup_counts, ["repeated_row", "conflicting_id"]).unionByName(
        unpivot(row_counts, list(checks))
    )


def city_name_matches(raw_names: DataFrame, cities: DataFrame) -> DataFrame:
    """Map raw city names to known cities, ignoring case, surrounding white
    space and Unicode normal form.

    An exact known name maps to itself.  Otherwise the name maps to the one
    known city with the same normal form, or to null when none or several
    share it.  The Python normaliser only sees distinct names, and the known
    cities are folded to one lookup row per normal form.
    """
    names = raw_names.select(F.col("raw_city")).where(F.col("raw_city").isNotNull()).distinct()
    by_norm = (
        cities.select("city")
        .distinct()
        .withColumn("norm", normal_form_udf("city"))
        .groupBy("norm")
        .agg(F.collect_set("city").alias("known_names"))
    )
    matched = names.withColumn("norm", normal_form_udf("raw_city")).join(
        bounded_broadcast(by_norm), "norm", "left"
    )
    city = (
        F.when(F.array_contains(F.col("known_names"), F.col("raw_city")), F.col("raw_city"))
        .when(F.size("known_names") == 1, F.col("known_names")[0])
    )
    return matched.select("raw_city", city.alias("city")).withColumn(
        "changed", F.coalesce(F.col("city").isNotNull() & (F.col("city") != F.col("raw_city")), F.lit(False))
    )


def raw_city_names(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct non-null city names used by shipments and scans."""
    return (
        shipments.select(F.col("origin_city").alias("raw_city"))
        .union(shipments.select(F.col("destination_city").alias("raw_city")))
        .union(events.select(F.col("city").alias("raw_city")))
        .where(F.col("raw_city").isNotNull())
        .distinct()
    )


SHIPMENT_DEDUP_SQL = "SELECT DISTINCT * FROM shipment_history"

DUPLICATE_PACKAGE_REPORT_SQL = """
WITH v AS (SELECT package_id, origin_city, destination_city, region, status, weight_kg, shipping_cost,
                  count(*) AS n FROM shipment_history GROUP BY ALL)
SELECT package_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM v GROUP BY package_id HAVING sum(n) >= 2
"""

SHIPMENT_QUALITY_REPORT_SQL = """
WITH region_map AS (
  SELECT c.city,
         CASE WHEN EXISTS (SELECT 1 FROM region_members m WHERE m.city = c.city AND m.region = 'EU_WEST') THEN 'EU_WEST'
              WHEN EXISTS (SELECT 1 FROM region_members m WHERE m.city = c.city AND m.region = 'EU_SOUTH') THEN 'EU_SOUTH'
              ELSE 'EU_NORTH' END AS region
  FROM cities c
),
lookup AS (SELECT DISTINCT city, region FROM region_map),
v AS (SELECT package_id, origin_city, destination_city, region, status, weight_kg, shipping_cost,
             count(*) AS n FROM shipment_history GROUP BY ALL),
per_id AS (SELECT package_id, sum(n) AS rows, count(*) AS versions FROM v GROUP BY package_id),
r AS (
  SELECT s.*, o.city IS NOT NULL AS origin_known, d.region AS dest_region
  FROM shipment_history s
  LEFT JOIN lookup o ON s.origin_city = o.city
  LEFT JOIN lookup d ON s.destination_city = d.city
)
SELECT 'repeated_row' AS "check", (SELECT coalesce(sum(rows - versions), 0) FROM per_id)::BIGINT AS failing_rows
UNION ALL SELECT 'conflicting_id', (SELECT coalesce(sum(rows) FILTER (WHERE versions >= 2), 0) FROM per_id)::BIGINT
UNION ALL SELECT 'null_origin', count(*) FILTER (WHERE origin_city IS NULL) FROM r
UNION ALL SELECT 'null_destination', count(*) FILTER (WHERE destination_city IS NULL) FROM r
UNION ALL SELECT 'unknown_city', count(*) FILTER (WHERE (origin_city IS NOT NULL AND NOT origin_known)
                                               OR (destination_city IS NOT NULL AND dest_region IS NULL)) FROM r
UNION ALL SELECT 'same_city', count(*) FILTER (WHERE origin_city = destination_city) FROM r
UNION ALL SELECT 'bad_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Delivered', 'In-Transit', 'Delayed')) FROM r
UNION ALL SELECT 'bad_weight', count(*) FILTER (WHERE weight_kg IS NULL OR NOT (weight_kg BETWEEN 0.25 AND 75)) FROM r
UNION ALL SELECT 'bad_cost', count(*) FILTER (WHERE shipping_cost IS NULL OR shipping_cost < 0) FROM r
UNION ALL SELECT 'null_region', count(*) FILTER (WHERE region IS NULL) FROM r
UNION ALL SELECT 'region_mismatch', count(*) FILTER (WHERE region IS NOT NULL AND dest_region IS NOT NULL
                                                  AND region <> dest_region) FROM r
"""

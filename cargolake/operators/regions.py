"""City-to-region dimension: build, validate and apply it.

Regions are labels, not geography.  Two explicit lists name the EU_WEST and
EU_SOUTH cities; every other known city is EU_NORTH.  A city on both lists is
EU_WEST.  Names compare exactly (case, white space and code points matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.functions.columns import DELAYED
from cargolake.operators.joins import bounded_broadcast

# Region labels, in lookup precedence: a city listed under WEST wins over SOUTH,
# and a known city on neither list falls back to NORTH.
WEST = "EU_WEST"
SOUTH = "EU_SOUTH"
NORTH = "EU_NORTH"


def build_region_map(cities: DataFrame, region_members: DataFrame) -> DataFrame:
    """One row per row of ``cities``: (city_id, city, region).

    The lists are folded to one row per listed name first, so a name listed
    twice never multiplies a city.  Listed names that are not known cities
    drop out in the left join.  Both sides are dimension-sized, so the join
    strategy is left to the planner.
    """
    listed = region_members.groupBy("city").agg(
        F.max(F.col("region") == F.lit(WEST)).alias("in_west"),
        F.max(F.col("region") == F.lit(SOUTH)).alias("in_south"),
    )
    return cities.join(listed, "city", "left").select(
        "city_id",
        "city",
        F.when(F.col("in_west"), F.lit(WEST))
        .when(F.col("in_south"), F.lit(SOUTH))
        .otherwise(F.lit(NORTH))
        .alias("region"),
    )


def city_lookup(region_map: DataFrame) -> DataFrame:
    """Distinct (city, region) pairs: the join side for name lookups.

    City ids are unique but names are not promised to be, so lookups go through
    this one-row-per-name view and never multiply the looked-up rows.
    """
    return region_map.select("city", "region").distinct()


def region_list_problems(cities: DataFrame, region_members: DataFrame, strict: bool = False) -> DataFrame:
    """(city, problem, regions) for names listed under several regions
    ('overlap') and listed names that are not known cities ('extra').

    In strict mode the job stops at the first problem, naming the city.
    """
    per_name = region_members.groupBy("city").agg(
        F.array_sort(F.collect_set("region")).alias("regions")
    )
    known = cities.select("city").distinct().withColumn("known", F.lit(True))
    flagged = per_name.join(known, "city", "left")
    is_overlap = F.size("regions") >= 2
    is_extra = F.col("known").isNull()
    if strict:
        flagged = fail_when(
            flagged,
            is_overlap | is_extra,
            F.concat(F.lit("region lists name a city that is listed twice or unknown: "), F.col("city")),
        )
    overlap = flagged.where(is_overlap).select("city", F.lit("overlap").alias("problem"), "regions")
    extra = flagged.where(is_extra).select("city", F.lit("extra").alias("problem"), "regions")
    return overlap.unionByName(extra)


def fail_when(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Stop the job when any row of ``df`` meets ``condition``.

    The check sits in a filter, so it runs whenever the rows are produced,
    including under ``count()``; a check in a projection could be pruned away.
    The optimizer may move the filter below other filters, so ``condition``
    must identify the offending rows on its own.
    """
    return df.where(F.when(condition, F.raise_error(message)).isNull())


def assign_regions(
    shipments: DataFrame, region_map: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``assigned_region`` and ``known_destination`` to every shipment row.

    A broadcast left join on the destination name keeps every row (repeats
    included) and does not shuffle the shipments.  In strict mode a non-null
    destination that is not a known city stops the job, naming the city.
    """
    lookup = bounded_broadcast(
        city_lookup(region_map).select(
            F.col("city").alias("destination_city"), F.col("region").alias("assigned_region")
        )
    )
    out = shipments.join(lookup, "destination_city", "left").select(
        "package_id",
        "destination_city",
        "region",
        "assigned_region",
        F.col("assigned_region").isNotNull().alias("known_destination"),
    )
    if strict:
        out = fail_when(
            out,
            F.col("destination_city").isNotNull() & F.col("assigned_region").isNull(),
            F.concat(F.lit("unknown destination city: "), F.col("destination_city")),
        )
    return out


def unassigned_members(universe: DataFrame, assigned: DataFrame, default_region: str) -> DataFrame:
    """Cities of ``universe`` that no list assigns, labelled ``default_region``."""
    return (
        universe.select("city")
        .subtract(assigned.select("city"))
        .withColumn("region", F.lit(default_region))
    )


def coverage_gaps(expected: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compare a mapping's cities with the expected list in both directions:
    (city, 'missing') for expected cities the mapping lacks and
    (city, 'extra') for mapped cities that are not expected."""
    exp = expected.select("city").distinct()
    got = mapping.select("city").distinct()
    return exp.subtract(got).withColumn("gap", F.lit("missing")).unionByName(
        got.subtract(exp).withColumn("gap", F.lit("extra"))
    )


def unknown_cities(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """(city, role, rows) for names used as origin or destination that no
    known city has exactly.  Names are counted first, so the anti join only
    sees one row per distinct (name, role)."""
    roles = shipments.select(
        F.explode(
            F.array(
                F.struct(F.col("origin_city").alias("city"), F.lit("origin").alias("role")),
                F.struct(F.col("destination_city").alias("city"), F.lit("destination").alias("role")),
            )
        ).alias("r")
    ).select("r.city", "r.role")
    counted = roles.where(F.col("city").isNotNull()).groupBy("city", "role").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.join(cities.select("city").distinct(), "city", "left_anti")


def region_flows(shipments: DataFrame, region_map: DataFrame) -> DataFrame:
    """Parcel counts per (origin_region, destination_region) from the mapping."""
    lookup = bounded_broadcast(city_lookup(region_map))
    origin = lookup.select(F.col("city").alias("origin_city"), F.col("region").alias("origin_region"))
    dest = lookup.select(
        F.col("city").alias("destination_city"), F.col("region").alias("destination_region")
    )
    return (
        shipments.select("origin_city", "destination_city", "status")
        .join(origin, "origin_city", "left")
        .join(dest, "destination_city", "left")
        .groupBy("origin_region", "destination_region")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.count_if(F.col("status") == F.lit(DELAYED)).alias("delayed"),
        )
    )


def origin_rank_within_region(shipments: DataFrame, region_map: DataFrame) -> DataFrame:
    """Rank known origin cities by volume inside their own region.

    Counting happens before ranking, so the window only sees one row per city.
    """
    from pyspark.sql import Window

    lookup = bounded_broadcast(
        city_lookup(region_map).select(
            F.col("city").alias("origin_city"), F.col("region").alias("origin_region")
        )
    )
    volumes = (
        shipments.select("origin_city")
        .join(lookup, "origin_city", "inner")
        .groupBy("origin_city", "origin_region")
        .agg(F.count(F.lit(1)).alias("volume"))
    )
    w = Window.partitionBy("origin_region").orderBy(F.desc("volume"))
    return volumes.withColumn("rank", F.rank().over(w).cast("int"))


REGION_MAP_BUILD_SQL = """
SELECT c.city_id, c.city,
       CASE WHEN EXISTS (SELECT 1 FROM region_members m WHERE m.city = c.city AND m.region = 'EU_WEST') THEN 'EU_WEST'
            WHEN EXISTS (SELECT 1 FROM region_members m WHERE m.city = c.city AND m.region = 'EU_SOUTH') THEN 'EU_SOUTH'
            ELSE 'EU_NORTH' END AS region
FROM cities c
"""

REGION_MAP_VALIDATION_SQL = """
WITH per_name AS (
  SELECT city, list_sort(list_distinct(list(region))) AS regions FROM region_members GROUP BY city
)
SELECT city, 'overlap' AS problem, regions FROM per_name WHERE len(regions) >= 2
UNION ALL
SELECT city, 'extra' AS problem, regions FROM per_name
WHERE city NOT IN (SELECT city FROM cities)
"""

_REGION_MAP_CTE = (
    f"WITH region_map AS ({REGION_MAP_BUILD_SQL}), "
    "lookup AS (SELECT DISTINCT city, region FROM region_map)"
)

REGION_ASSIGNMENT_SQL = f"""
{_REGION_MAP_CTE}
SELECT s.package_id, s.destination_city, s.region, l.region AS assigned_region,
       l.region IS NOT NULL AS known_destination
FROM shipment_history s LEFT JOIN lookup l ON s.destination_city = l.city
"""

UNKNOWN_CITY_REPORT_SQL = """
WITH roles AS (
  SELECT origin_city AS city, 'origin' AS role FROM shipment_history
  UNION ALL
  SELECT destination_city AS city, 'destination' AS role FROM shipment_history
)
SELECT city, role, count(*) AS rows FROM roles
WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM cities)
GROUP BY city, role
"""

REGION_FLOW_MATRIX_SQL = f"""
{_REGION_MAP_CTE}
SELECT o.region AS origin_region, d.region AS destination_region,
       count(*) AS parcels, count(*) FILTER (WHERE s.status = 'Delayed') AS delayed
FROM shipment_history s
LEFT JOIN lookup o ON s.origin_city = o.city
LEFT JOIN lookup d ON s.destination_city = d.city
GROUP BY 1, 2
"""

ORIGIN_RANK_WITHIN_REGION_SQL = f"""
{_REGION_MAP_CTE},
volumes AS (
  SELECT s.origin_city, l.region AS origin_region, count(*) AS volume
  FROM shipment_history s JOIN lookup l ON s.origin_city = l.city
  GROUP BY 1, 2
)
SELECT origin_city, origin_region, volume,
       CAST(rank() OVER (PARTITION BY origin_region ORDER BY volume DESC) AS INTEGER) AS rank
FROM volumes
"""

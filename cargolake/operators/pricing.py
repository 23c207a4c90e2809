"""Invoice pricing: base rate plus the region's flat fuel surcharge.

The rate tables are dimensions of a few rows per region, so they are
broadcast (after a size check) and the shipment table is never shuffled for
the join.  Sums of invoice lines are partial aggregates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.columns import week_start
from cargolake.operators.joins import bounded_broadcast


def rate_table(spark, rows: list[tuple[str, float]]) -> DataFrame:
    """A surcharge table (region, fuel_surcharge) from literal rows."""
    from cargolake.schemas import FUEL_INDEX

    return spark.createDataFrame(rows, FUEL_INDEX)


def invoice_lines(shipments: DataFrame, rates: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One line per (shipment row, rate row) pair with equal region.

    Inner join on the exact region text: a null or unrated region bills
    nothing, and a region with two rate rows bills its parcels twice.  The
    surcharge is a flat amount; the total is null when either part is.
    """
    joined = shipments.select("package_id", "region", "shipping_cost", *extra_columns).join(
        bounded_broadcast(rates.select("region", "fuel_surcharge")), "region", "inner"
    )
    return joined.select(
        "package_id",
        "region",
        F.col("shipping_cost").alias("base_rate"),
        "fuel_surcharge",
        (F.col("shipping_cost") + F.col("fuel_surcharge")).alias("total_invoice"),
        *extra_columns,
    )


def invoice_sample(lines: DataFrame, limit: int = 10, repeatable: bool = False) -> DataFrame:
    """Any ``limit`` invoice lines, as a quick look at priced parcels.

    With ``repeatable`` the lines are the first by package id (then region
    and amounts), planned as a top-k: each task keeps its best ``limit``
    rows, so the whole table is never sorted.
    """
    if repeatable:
        return lines.orderBy("package_id", "region", "base_rate", "fuel_surcharge").limit(limit)
    return lines.limit(limit)


def invoice_totals(lines: DataFrame, key: str, count_name: str = "lines") -> DataFrame:
    """Lines and base, surcharge and invoice totals per ``key`` value."""
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("base_rate").alias("base_total"),
        F.sum("fuel_surcharge").alias("surcharge_total"),
        F.sum("total_invoice").alias("invoice_total"),
    )


BILLED = "billed"
OUTCOMES = (BILLED, "no_region", "no_rate", "no_total")


def invoice_outcomes(shipments: DataFrame, rates: DataFrame) -> DataFrame:
    """``shipments`` with the number of their invoice ``lines``, the sum of the
    totals (``invoiced``) and the ``outcome``: billed, or left out for want of a
    region, a rate or a total.

    Rates are first reduced to a row per region, so every shipment stays one row.
    """
    per_region = rates.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("fuel_surcharge").alias("priced"),
        F.sum("fuel_surcharge").alias("surcharges"),
    )
    cost = F.col("shipping_cost")
    joined = shipments.join(bounded_broadcast(per_region), "region", "left")
    outcome = (
        F.when(F.col("region").isNull(), "no_region")
        .when(F.col("lines").isNull(), "no_rate")
        .when(cost.isNull() | (F.col("priced") == 0), "no_total")
        .otherwise(BILLED)
    )
    return joined.select(
        *shipments.columns,
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.when(F.col("priced") > 0, cost * F.col("priced") + F.col("surcharges")).alias("invoiced"),
        outcome.alias("outcome"),
    )


def invoice_account(outcomes: DataFrame) -> DataFrame:
    """Shipments, lines and sums per outcome; all outcomes have a row."""
    sums = outcomes.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("lines").alias("lines"),
        F.sum("shipping_cost").alias("base_total"),
        F.sum("invoiced").alias("invoice_total"),
    )
    names = outcomes.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    return names.join(sums, "outcome", "left").fillna(0, ["shipments", "lines"])


def surcharge_what_if(lines: DataFrame, delta: float = 0.50) -> DataFrame:
    """Invoice totals per region now and with every surcharge raised by ``delta``."""
    priced = F.col("base_rate").isNotNull() & F.col("fuel_surcharge").isNotNull()
    out = lines.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(priced).alias("priced"),
        F.sum(F.when(priced, F.col("base_rate") + F.col("fuel_surcharge"))).alias("current_total"),
        F.sum(F.when(priced, F.col("base_rate") + F.col("fuel_surcharge") + F.lit(delta))).alias("new_total"),
    )
    return out.withColumn("difference", F.col("new_total") - F.col("current_total"))


def rate_key_problems(rates: DataFrame) -> DataFrame:
    """Regions (null included) that have more than one rate row."""
    return (
        rates.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("rate_rows"),
            F.array_sort(F.collect_set("fuel_surcharge")).alias("rates"),
        )
        .where(F.col("rate_rows") > 1)
    )


def effective_rates(updates: DataFrame) -> DataFrame:
    """The rate in force per (region, effective_at) after restatements.

    Rows with a null surcharge are ignored; among the rest the latest
    ``recorded_at`` wins, then the largest ``update_id``.
    """
    return (
        updates.where(F.col("fuel_surcharge").isNotNull())
        .groupBy("region", "effective_at")
        .agg(F.max_by("fuel_surcharge", F.struct("recorded_at", "update_id")).alias("fuel_surcharge"))
    )


def surcharge_change_log(updates: DataFrame) -> DataFrame:
    """Effective rate per region and date with the change from the previous one."""
    prev = F.lag("fuel_surcharge").over(Window.partitionBy("region").orderBy("effective_at"))
    return (
        effective_rates(updates)
        .withColumn("previous_surcharge", prev)
        .withColumn("change", F.col("fuel_surcharge") - F.col("previous_surcharge"))
        .select("region", "effective_at", "fuel_surcharge", "previous_surcharge", "change")
    )


def surcharge_periods(updates: DataFrame) -> DataFrame:
    """Validity periods [valid_from, valid_to) of each region's rate; the last
    period is open-ended (null ``valid_to``)."""
    nxt = F.lead("effective_at").over(Window.partitionBy("region").orderBy("effective_at"))
    return effective_rates(updates).select(
        "region",
        F.col("effective_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "fuel_surcharge",
    )


def first_scans(events: DataFrame) -> DataFrame:
    """Earliest scan time per parcel."""
    return events.groupBy("package_id").agg(F.min("event_time").alias("first_scan_at"))


def price_as_of_first_scan(
    shipments: DataFrame, events: DataFrame, periods: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Price every shipment row with the rate in force at its first scan.

    Scans are reduced to one row per parcel before the join, so the
    parcel-level join shuffles one row per parcel from each side.  The periods
    are a small dimension: a broadcast join on region with the range test
    valid_from <= t < valid_to as a join condition.
    """
    priced = shipments.select("package_id", "region", "shipping_cost", *extra_columns).join(
        first_scans(events), "package_id", "left"
    )
    p = bounded_broadcast(periods).alias("p")
    cond = (
        (F.col("s.region") == F.col("p.region"))
        & (F.col("p.valid_from") <= F.col("s.first_scan_at"))
        & (F.col("p.valid_to").isNull() | (F.col("s.first_scan_at") < F.col("p.valid_to")))
    )
    return priced.alias("s").join(p, cond, "left").select(
        F.col("s.package_id").alias("package_id"),
        F.col("s.region").alias("region"),
        F.col("s.first_scan_at").alias("first_scan_at"),
        F.col("s.shipping_cost").alias("base_rate"),
        F.col("p.fuel_surcharge").alias("fuel_surcharge"),
        (F.col("s.shipping_cost") + F.col("p.fuel_surcharge")).alias("total_invoice"),
        *extra_columns,
    )


def weekly_invoice_impact(priced: DataFrame) -> DataFrame:
    """Weekly totals per region of rows priced at their first-scan rate."""
    return (
        priced.where(F.col("first_scan_at").isNotNull() & F.col("fuel_surcharge").isNotNull())
        .groupBy(week_start("first_scan_at").alias("week_start"), "region")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.sum("fuel_surcharge").alias("surcharge_total"),
            F.sum("total_invoice").alias("invoice_total"),
        )
    )


def refreshed_rates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The rate table after applying the feed: each updated region gets its
    latest usable rate (latest effective_at, then recorded_at, then
    update_id); regions without a usable update keep their current rows."""
    latest = (
        updates.where(F.col("fuel_surcharge").isNotNull())
        .groupBy("region")
        .agg(
            F.max_by("fuel_surcharge", F.struct("effective_at", "recorded_at", "update_id")).alias(
                "fuel_surcharge"
            )
        )
    )
    untouched = current.select("region", "fuel_surcharge").join(latest.select("region"), "region", "left_anti")
    return latest.unionByName(untouched)


_LINES_SQL = """
SELECT s.package_id, s.region, s.origin_city, s.status, s.shipping_cost AS base_rate, f.fuel_surcharge,
       s.shipping_cost + f.fuel_surcharge AS total_invoice
FROM shipment_history s JOIN fuel_index f ON s.region = f.region
"""


INVOICE_BY_REGION_SQL = f"""
SELECT region, count(*) AS shipments, sum(base_rate) AS base_total,
       sum(fuel_surcharge) AS surcharge_total, sum(total_invoice) AS invoice_total
FROM ({_LINES_SQL}) GROUP BY region
"""

INVOICE_BY_ORIGIN_SQL = f"""
SELECT origin_city, count(*) AS lines, sum(base_rate) AS base_total,
       sum(fuel_surcharge) AS surcharge_total, sum(total_invoice) AS invoice_total
FROM ({_LINES_SQL}) GROUP BY origin_city
"""

INVOICE_BY_STATUS_SQL = f"""
SELECT status, count(*) AS lines, sum(base_rate) AS base_total,
       sum(fuel_surcharge) AS surcharge_total, sum(total_invoice) AS invoice_total
FROM ({_LINES_SQL}) GROUP BY status
"""

SURCHARGE_WHAT_IF_SQL = f"""
SELECT region, count(*) AS lines, count(total_invoice) AS priced,
       sum(total_invoice) AS current_total, sum(total_invoice + 0.50) AS new_total,
       sum(total_invoice + 0.50) - sum(total_invoice) AS difference
FROM ({_LINES_SQL}) GROUP BY region
"""

INVOICE_RUN_SQL = """
WITH rows AS (SELECT row_number() OVER () AS id, * FROM shipment_history),
lines AS (
  SELECT r.id, count(f.region) AS lines, sum(r.shipping_cost + f.fuel_surcharge) AS total
  FROM rows r LEFT JOIN fuel_index f ON r.region = f.region GROUP BY r.id
),
judged AS (
  SELECT CASE WHEN r.region IS NULL THEN 'no_region' WHEN l.lines = 0 THEN 'no_rate'
              WHEN l.total IS NULL THEN 'no_total' ELSE 'billed' END AS outcome,
         r.shipping_cost, l.lines, l.total
  FROM rows r JOIN lines l ON r.id = l.id
)
SELECT o.outcome, count(j.outcome) AS shipments, CAST(coalesce(sum(j.lines), 0) AS BIGINT) AS lines,
       sum(j.shipping_cost) AS base_total, sum(j.total) AS invoice_total
FROM (VALUES ('billed'), ('no_region'), ('no_rate'), ('no_total')) o(outcome)
LEFT JOIN judged j ON o.outcome = j.outcome GROUP BY o.outcome
"""

RATE_KEY_CHECK_SQL = """
SELECT region, count(*) AS rate_rows,
       list_sort(list_distinct(list(fuel_surcharge) FILTER (WHERE fuel_surcharge IS NOT NULL))) AS rates
FROM fuel_index GROUP BY region HAVING count(*) > 1
"""

_EFFECTIVE_SQL = """
SELECT region, effective_at, arg_max(fuel_surcharge, (recorded_at, update_id)) AS fuel_surcharge
FROM fuel_rate_updates WHERE fuel_surcharge IS NOT NULL GROUP BY region, effective_at
"""

SURCHARGE_CHANGE_LOG_SQL = f"""
SELECT region, effective_at, fuel_surcharge,
       lag(fuel_surcharge) OVER (PARTITION BY region ORDER BY effective_at) AS previous_surcharge,
       fuel_surcharge - lag(fuel_surcharge) OVER (PARTITION BY region ORDER BY effective_at) AS change
FROM ({_EFFECTIVE_SQL})
"""

SURCHARGE_EFFECTIVE_PERIODS_SQL = f"""
SELECT region, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY region ORDER BY effective_at) AS valid_to, fuel_surcharge
FROM ({_EFFECTIVE_SQL})
"""

ASOF_INVOICE_PRICING_SQL = f"""
WITH periods AS ({SURCHARGE_EFFECTIVE_PERIODS_SQL}),
firsts AS (SELECT package_id, min(event_time) AS first_scan_at FROM parcel_events GROUP BY package_id),
rows AS (
  SELECT s.package_id, s.region, f.first_scan_at, s.shipping_cost
  FROM shipment_history s LEFT JOIN firsts f ON s.package_id = f.package_id
)
SELECT r.package_id, r.region, r.first_scan_at, r.shipping_cost AS base_rate, p.fuel_surcharge,
       r.shipping_cost + p.fuel_surcharge AS total_invoice
FROM rows r LEFT JOIN periods p
  ON r.region = p.region AND p.valid_from <= r.first_scan_at
 AND (p.valid_to IS NULL OR r.first_scan_at < p.valid_to)
"""

WEEKLY_INVOICE_IMPACT_SQL = f"""
SELECT CAST(date_trunc('week', first_scan_at AT TIME ZONE 'UTC') AS DATE) AS week_start, region,
       count(*) AS parcels, sum(fuel_surcharge) AS surcharge_total, sum(total_invoice) AS invoice_total
FROM ({ASOF_INVOICE_PRICING_SQL})
WHERE first_scan_at IS NOT NULL AND fuel_surcharge IS NOT NULL
GROUP BY 1, 2
"""

"""Invoices per delivered parcel, and what restated surcharges change about them.

Two time axes matter for a surcharge: from when it applies (``effective_at``)
and since when it is known (``recorded_at``).  An invoice is priced with what
was known when it was written; a correction compares that with what is known
now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.columns import DELIVERED, week_start
from cargolake.operators.joins import bounded_broadcast
from cargolake.operators.pricing import SURCHARGE_EFFECTIVE_PERIODS_SQL

INVOICE_COLUMNS = ["package_id", "billed_at", "region", "base_rate", "fuel_surcharge", "total_invoice"]

# Why a delivered parcel is not invoiced, in the order they are tested.
NO_SHIPMENT = "no_shipment"
NO_REGION, SEVERAL_REGIONS = "no_region", "several_regions"
NO_COST, SEVERAL_COSTS = "no_cost", "several_costs"
NO_RATE = "no_rate"


def deliveries(scans: DataFrame) -> DataFrame:
    """When each delivered parcel is billed: as its first delivery scan arrives."""
    return scans.where(F.col("status") == F.lit(DELIVERED)).groupBy("package_id").agg(F.min("received_at").alias("billed_at"))


def known_rates(updates: DataFrame) -> DataFrame:
    """The surcharge one would have looked up at any time, per region:
    (region, known_from, known_to, fuel_surcharge).

    A change counts from when it both applies and is recorded.  Of all that
    count, the latest ``effective_at`` wins, then the latest ``recorded_at``,
    then the largest ``update_id``; a late restatement of an older rate thus
    changes nothing for new invoices.
    """
    rate = F.struct("effective_at", "recorded_at", "update_id", "fuel_surcharge")
    changes = (
        updates.where(F.col("fuel_surcharge").isNotNull())
        .groupBy("region", F.greatest("effective_at", "recorded_at").alias("known_from"))
        .agg(F.max(rate).alias("rate"))
    )
    so_far = Window.partitionBy("region").orderBy("known_from")
    return changes.select(
        "region",
        "known_from",
        F.lead("known_from").over(so_far).alias("known_to"),
        F.max("rate").over(so_far)["fuel_surcharge"].alias("fuel_surcharge"),
    )


def bill_deliveries(delivered: DataFrame, shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Every delivered parcel (``package_id``, ``billed_at``) with its invoice, or
    the ``reason`` why it has none.

    Region and base rate must be clear from the parcel's shipment rows: rows
    without a value don't matter, rows that contradict each other leave the
    parcel unbilled.  Shipments are reduced to a row per parcel in every task
    before they move; the surcharges are few and broadcast.
    """
    both = [f(c).alias(f"{name}_{c}") for c in ("region", "shipping_cost") for name, f in (("min", F.min), ("max", F.max))]
    parcels = shipments.groupBy("package_id").agg(*both, F.lit(True).alias("found"))
    rates = bounded_broadcast(known_rates(updates)).alias("r")
    in_force = (
        (F.col("p.min_region") == F.col("r.region"))
        & (F.col("r.known_from") <= F.col("p.billed_at"))
        & (F.col("r.known_to").isNull() | (F.col("p.billed_at") < F.col("r.known_to")))
    )
    priced = delivered.select("package_id", "billed_at").join(parcels, "package_id", "left").alias("p").join(rates, in_force, "left")
    reason = (
        F.when(F.col("found").isNull(), NO_SHIPMENT)
        .when(F.col("min_region").isNull(), NO_REGION)
        .when(F.col("min_region") != F.col("max_region"), SEVERAL_REGIONS)
        .when(F.col("min_shipping_cost").isNull(), NO_COST)
        .when(F.col("min_shipping_cost") != F.col("max_shipping_cost"), SEVERAL_COSTS)
        .when(F.col("fuel_surcharge").isNull(), NO_RATE)
    )
    billed = lambda value, name: F.when(reason.isNull(), value).alias(name)
    base = F.col("min_shipping_cost")
    return priced.select(
        "package_id",
        "billed_at",
        billed(F.col("min_region"), "region"),
        billed(base, "base_rate"),
        billed(F.col("fuel_surcharge"), "fuel_surcharge"),
        billed(base + F.col("fuel_surcharge"), "total_invoice"),
        reason.alias("reason"),
    )


def invoice_corrections(invoices: DataFrame, periods: DataFrame) -> DataFrame:
    """Credit and debit notes: invoices whose surcharge was restated afterwards.

    ``periods`` are the surcharges as known today
    (:func:`cargolake.operators.pricing.surcharge_periods`).  A positive
    ``correction`` is charged in addition, a negative one credited.
    """
    p = bounded_broadcast(periods.withColumnRenamed("fuel_surcharge", "corrected_surcharge")).alias("p")
    then = (
        (F.col("i.region") == F.col("p.region"))
        & (F.col("p.valid_from") <= F.col("i.billed_at"))
        & (F.col("p.valid_to").isNull() | (F.col("i.billed_at") < F.col("p.valid_to")))
    )
    return (
        invoices.alias("i")
        .join(p, then)
        .where(F.col("fuel_surcharge") != F.col("corrected_surcharge"))
        .select(
            "package_id",
            "i.region",
            "billed_at",
            F.col("fuel_surcharge").alias("invoiced_surcharge"),
            "corrected_surcharge",
            (F.col("corrected_surcharge") - F.col("fuel_surcharge")).alias("correction"),
        )
    )


LEVELS = {
    "all": [],
    "region": ["region"],
    "status": ["status"],
    "week": ["week_start"],
    "region_status": ["region", "status"],
    "region_week": ["region", "week_start"],
}


def invoice_totals_by_level(priced: DataFrame, levels: dict[str, list[str]] = LEVELS) -> DataFrame:
    """Invoice totals of rows priced at their first scan, for several groupings
    in one pass over the rows.

    ``level`` names the grouping of a row.  Columns it does not group by are
    null there; a missing region or status within its own level is a row of its
    own, so the two are never mixed up.
    """
    keys = ["region", "status", "week_start"]
    rows = priced.where(F.col("total_invoice").isNotNull()).withColumn("week_start", week_start("first_scan_at"))
    totals = rows.groupingSets([[F.col(k) for k in level] for level in levels.values()], *keys).agg(
        F.grouping_id().alias("open"),
        F.count(F.lit(1)).alias("parcels"),
        F.sum("base_rate").alias("base_total"),
        F.sum("fuel_surcharge").alias("surcharge_total"),
        F.sum("total_invoice").alias("invoice_total"),
    )
    # The grouping id has a bit for each key that is summed over, the first key highest.
    open_keys = {name: sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in level) for name, level in levels.items()}
    named = F.create_map(*(F.lit(part) for name, number in open_keys.items() for part in (number, name)))
    return totals.select(named[F.col("open").cast("int")].alias("level"), *keys, "parcels", "base_total", "surcharge_total", "invoice_total")


DELIVERY_INVOICES_SQL = """
WITH delivered AS (
  SELECT package_id, min(received_at) AS billed_at FROM parcel_events WHERE status = 'Delivered' GROUP BY package_id
),
parcels AS (
  SELECT package_id, min(region) AS region, min(shipping_cost) AS base_rate FROM shipment_history
  GROUP BY package_id HAVING count(DISTINCT region) = 1 AND count(DISTINCT shipping_cost) = 1
)
SELECT package_id, billed_at, p.region, base_rate,
       arg_max(fuel_surcharge, (effective_at, recorded_at, update_id)) AS fuel_surcharge,
       base_rate + arg_max(fuel_surcharge, (effective_at, recorded_at, update_id)) AS total_invoice
FROM delivered JOIN parcels p USING (package_id)
JOIN fuel_rate_updates u ON u.region = p.region AND u.fuel_surcharge IS NOT NULL
 AND u.effective_at <= billed_at AND u.recorded_at <= billed_at
GROUP BY package_id, billed_at, p.region, base_rate
"""

INVOICE_CORRECTIONS_SQL = f"""
SELECT i.package_id, i.region, i.billed_at, i.fuel_surcharge AS invoiced_surcharge,
       p.fuel_surcharge AS corrected_surcharge, p.fuel_surcharge - i.fuel_surcharge AS correction
FROM ({DELIVERY_INVOICES_SQL}) i JOIN ({SURCHARGE_EFFECTIVE_PERIODS_SQL}) p
  ON i.region = p.region AND p.valid_from <= i.billed_at AND (p.valid_to IS NULL OR i.billed_at < p.valid_to)
WHERE p.fuel_surcharge <> i.fuel_surcharge
"""

"""Invoices on delivery, corrections, totals by level and forecasts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cargolake.operators import billing, forecast, pricing
from cargolake.plans import billing_jobs
from cargolake.schemas import FUEL_RATE_UPDATES, PARCEL_EVENTS, SHIPMENT_HISTORY
from cargolake.streaming import invoice_stream
from oracle import assert_same

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(days: float) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def scan(event_id, package, received, status="Delivered"):
    return (event_id, package, status, "Lund", at(received - 0.1), at(received), None, None)


def shipment(package, region="EU_WEST", cost=10.0):
    return (package, "Lund", "Brno", region, "Delivered", 1.0, cost)


# (update_id, region, fuel_surcharge, effective_at, recorded_at): the rate of day 0
# is restated on day 5, long after day 4's rate replaced it.
UPDATES = [
    (1, "EU_WEST", 1.0, at(0), at(-1)),
    (2, "EU_WEST", 2.0, at(4), at(6)),
    (3, "EU_WEST", 1.5, at(0), at(5)),
    (4, "EU_WEST", None, at(0), at(0)),
    (5, "EU_SOUTH", 3.0, at(20), at(0)),
]
SHIPMENTS = [
    shipment("P1"), shipment("P1"), shipment("P1", region=None), shipment("P2", cost=None), shipment("P3"),
    shipment("P3", cost=11.0), shipment("P4", region="EU_SOUTH"), shipment("P5"), shipment("P6"), shipment("P6", region="EU_SOUTH"),
    shipment("P8"), shipment("P9", region=None),
]
SCANS = [
    scan(1, "P1", 0.5, "In-Transit"), scan(2, "P1", 1), scan(3, "P2", 1), scan(4, "P3", 1.5), scan(5, "P4", 2),
    scan(2, "P1", 3), scan(6, "P5", 5.5), scan(7, "P6", 6), scan(8, "P7", 6), scan(9, "P1", 7), scan(10, "P8", 7), scan(11, "P9", 8),
]
INVOICED = {"P1": 1.0, "P5": 1.5, "P8": 2.0}
LEFT_OUT = {
    "P2": "no_cost", "P3": "several_costs", "P4": "no_rate", "P6": "several_regions", "P7": "no_shipment", "P9": "no_region"
}


def frames(spark):
    make = spark.createDataFrame
    return make(SCANS, PARCEL_EVENTS), make(SHIPMENTS, SHIPMENT_HISTORY), make(UPDATES, FUEL_RATE_UPDATES)


def test_deliveries_are_billed_at_the_rate_known_then(spark):
    scans, shipments, updates = frames(spark)
    billed = billing.bill_deliveries(billing.deliveries(scans), shipments, updates).collect()
    assert {r.package_id: r.fuel_surcharge for r in billed if not r.reason} == INVOICED
    assert {r.package_id: r.reason for r in billed if r.reason} == LEFT_OUT
    assert all(r.total_invoice == (None if r.reason else 10.0 + r.fuel_surcharge) for r in billed)


def test_corrections_lead_to_todays_rates(spark):
    scans, shipments, updates = frames(spark)
    invoices = billing.bill_deliveries(billing.deliveries(scans), shipments, updates).where("reason IS NULL")
    notes = {r.package_id: r for r in billing.invoice_corrections(invoices, pricing.surcharge_periods(updates)).collect()}
    assert {p: r.correction for p, r in notes.items()} == {"P1": 0.5, "P5": 0.5}  # P8 was billed at the final rate


def test_a_batch_of_invoices_is_a_file_a_day(spark, scratch_dir):
    folder, parcels = f"{scratch_dir}/invoice-files", [f"P{i}" for i in range(60)]
    rows = [scan(i, p, 1.5 + i % 2) for i, p in enumerate(parcels)]  # made-up deliveries on two days
    spark.createDataFrame(rows, PARCEL_EVENTS).coalesce(1).write.parquet(f"{folder}/feed")
    shipments = spark.createDataFrame([shipment(p) for p in parcels], SHIPMENT_HISTORY)
    updates = spark.createDataFrame(UPDATES[:1], FUEL_RATE_UPDATES)
    invoice_stream.start_delivery_invoices(
        spark, f"{folder}/feed", lambda: shipments, lambda: updates, f"{folder}/billing", f"{folder}/progress"
    ).awaitTermination()
    invoices = invoice_stream.delivery_invoices(spark, f"{folder}/billing")
    assert sorted(r.package_id for r in invoices.collect()) == sorted(parcels)
    assert len(invoices.inputFiles()) == 2


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_stream_bills_once_across_stops_and_late_rates(spark, scratch_dir, files_per_batch):
    folder = f"{scratch_dir}/invoices-{files_per_batch}"
    _, shipments, updates = frames(spark)
    for part in range(4):
        rows = spark.createDataFrame(SCANS[3 * part : 3 * part + 3], PARCEL_EVENTS).coalesce(1)
        rows.write.mode("append").parquet(f"{folder}/feed")
        recorded = updates.where(F.col("recorded_at") <= F.lit(SCANS[3 * part + 2][5]))
        for _ in range(2):  # the second run repeats the batch as if it had failed before its end
            query = invoice_stream.start_delivery_invoices(
                spark, f"{folder}/feed", lambda: shipments, lambda: recorded, f"{folder}/billing", f"{folder}/progress",
                max_files_per_trigger=files_per_batch,
            )
            query.awaitTermination()
            commits = f"{folder}/progress/commits"
            for name in (str(part), f".{part}.crc"):
                if os.path.exists(f"{commits}/{name}"):
                    os.remove(f"{commits}/{name}")
    invoices = invoice_stream.delivery_invoices(spark, f"{folder}/billing").collect()
    assert sorted((r.package_id, r.fuel_surcharge) for r in invoices) == sorted(INVOICED.items())
    aside = invoice_stream.parcels_set_aside(spark, f"{folder}/billing").collect()
    assert sorted((r.package_id, r.reason) for r in aside) == sorted(LEFT_OUT.items())


def test_every_level_equals_its_own_group_by(spark, odd):
    got = billing_jobs.invoice_totals_by_level(spark, odd)
    columns = ["parcels", "base_total", "surcharge_total", "invoice_total"]
    for level, keys in billing.LEVELS.items():
        selected = ", ".join([*keys, "count(*) AS parcels", "sum(base_rate)", "sum(fuel_surcharge)", "sum(total_invoice)"])
        sql = f"""
        WITH rows AS (
          SELECT s.*, CAST(date_trunc('week', f.t AT TIME ZONE 'UTC') AS DATE) AS week_start, s.shipping_cost AS base_rate,
                 p.fuel_surcharge, s.shipping_cost + p.fuel_surcharge AS total_invoice
          FROM shipment_history s
          JOIN (SELECT package_id, min(event_time) AS t FROM parcel_events GROUP BY 1) f USING (package_id)
          JOIN ({pricing.SURCHARGE_EFFECTIVE_PERIODS_SQL}) p
            ON p.region = s.region AND p.valid_from <= f.t AND (p.valid_to IS NULL OR f.t < p.valid_to)
        )
        SELECT {selected} FROM rows WHERE total_invoice IS NOT NULL {"GROUP BY ALL" if keys else ""}"""
        named = f"SELECT * FROM ({sql}) AS t({', '.join([*keys, *columns])})"
        assert_same(got.where(F.col("level") == level).select(*keys, *columns), odd, named)
    assert got.where("level = 'status' AND status IS NULL").count() == 1


def weekly_rows(spark, volume, weeks=30):
    rows = [(region, 2900 + w, float(f(w)), 10.0 * f(w)) for region, f in volume.items() for w in range(weeks)]
    return spark.createDataFrame(rows, "region string, week int, parcels double, base_total double")


def test_forecast_follows_a_trend_and_beats_last_week(spark):
    rng = random.Random(8)
    volume = {"up": lambda w: 100 + 20 * w + rng.randint(-5, 5), "flat": lambda w: 500 + 100 * rng.choice([-1, 1])}
    weekly = weekly_rows(spark, volume, weeks=34).checkpoint()
    updates = spark.createDataFrame([(1, "up", 2.0, at(-3000), at(-3000))], FUEL_RATE_UPDATES)
    seen = weekly.where("week < 2930")
    got = {(r.region, r.week_start): r for r in forecast.invoice_forecast(seen, updates).collect()}
    assert len(got) == 8 and {r.method for (region, _), r in got.items() if region == "up"} <= {"line_of_8_weeks", "line_of_12_weeks"}
    last = {r.region: r.base_total for r in weekly.where("week = 2929").collect()}
    for row in weekly.where("week >= 2930").collect():
        found = got[row.region, dt.date(1970, 1, 5) + dt.timedelta(weeks=row.week)]
        assert found.typical_error <= found.naive_error
        if row.region == "up":
            total, naive = row.base_total + 2 * row.parcels, last["up"] * 1.2
            assert abs(found.invoice_total - total) < abs(naive - total)


def test_forecast_of_short_and_empty_histories(spark):
    updates = spark.createDataFrame([], FUEL_RATE_UPDATES)
    short = forecast.invoice_forecast(weekly_rows(spark, {"new": lambda w: 7}, weeks=2), updates, horizon=2).collect()
    assert [(r.method, r.parcels, r.invoice_total, r.typical_error) for r in short] == [(forecast.NAIVE, 7.0, 70.0, None)] * 2
    assert forecast.invoice_forecast(weekly_rows(spark, {}), updates).count() == 0

"""Laws of the version history and the clean shipment table, on made-up rows."""

from __future__ import annotations

from cargolake.operators import cleaning
from cargolake.operators.regions import build_region_map
from cargolake.plans import scan_jobs
from cargolake.schemas import SHIPMENT_HISTORY


def test_copies_that_contradict_each_other_are_all_quarantined(spark):
    row = lambda p, origin="Lund", status="Delivered", cost=5.0, to="Brno": (p, origin, to, "wrong", status, 1.0, cost)
    rows = [
        row("same"), row("same", " LUND ", "delivered\t"), row("same", cost=-1.0), row("differ"), row("differ", cost=6.0),
        row("away", "Atlantis"), row("circle", to="lund"), row("odd", status="Lost"), row("null", None),
    ]
    cities = spark.createDataFrame([(1, "Lund"), (2, "Brno")], "city_id int, city string")
    members = spark.createDataFrame([("EU_SOUTH", "Brno")], "region string, city string")

    def clean(shipments):
        repaired = cleaning.repair_rows(shipments, cities, build_region_map(cities, members))
        parcels = cleaning.clean_parcels(repaired)
        return parcels.where("clean IS NOT NULL").select("clean.*"), cleaning.quarantine(repaired, parcels)

    table, rejected = clean(spark.createDataFrame(rows, SHIPMENT_HISTORY))
    assert [tuple(r) for r in table.collect()] == [("same", "Lund", "Brno", "EU_SOUTH", "Delivered", 1.0, 5.0)]
    assert sorted((r.package_id, r.reason) for r in rejected.collect()) == [
        ("away", "bad_origin"), ("circle", "same_city"), ("differ", "conflicting_copies"), ("differ", "conflicting_copies"),
        ("null", "bad_origin"), ("odd", "bad_status"), ("same", "bad_cost"),
    ]
    again, left = clean(table)
    assert again.collect() == table.collect() and left.count() == 0


def test_a_delayed_scan_counts_although_its_first_copy_has_no_city(spark, scratch_dir):
    folder = f"{scratch_dir}/delays"
    spark.sql("""
        SELECT 1L AS event_id, 'P' AS package_id, 'Delayed' AS status, city, TIMESTAMP '2026-01-05 10:00' AS event_time,
               received_at, 'S' AS scanner_id, CAST(null AS STRING) AS note
        FROM VALUES (null, TIMESTAMP '2026-01-05 11:00'), ('Lund', TIMESTAMP '2026-01-05 12:00') AS t(city, received_at)
    """).write.parquet(f"{folder}/parcel_events.parquet")
    (row,) = scan_jobs.rolling_7day_delays_by_city(spark, folder).collect()
    assert (row.city, row.delayed_day, row.delayed_7d) == ("Lund", 1, 1)

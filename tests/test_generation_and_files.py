"""Generator properties and export round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cargolake.operators import regions, synth
from cargolake.schemas import SHIPMENT_HISTORY
from cargolake.sources import files
from cargolake.sources.tables import read_table


@pytest.fixture(scope="module")
def region_map(spark, sf001):
    return regions.build_region_map(read_table(spark, sf001, "cities"), read_table(spark, sf001, "region_members"))


def test_generated_rows_follow_the_rules(spark, region_map):
    df = synth.generate_shipments(spark, region_map, 5000, seed=7)
    rows = df.collect()
    assert len(rows) == 5000
    assert len({r.package_id for r in rows}) == 5000
    assert all(r.origin_city != r.destination_city for r in rows)
    assert all(0.25 <= r.weight_kg <= 75.0 for r in rows)
    assert all(4.71 <= r.shipping_cost <= 188.25 for r in rows)
    assert {r.status for r in rows} == {"Delivered", "In-Transit", "Delayed"}
    mapping = {r.city: r.region for r in region_map.collect()}
    assert all(mapping[r.destination_city] == r.region for r in rows)
    for r in rows:
        base = 4.50 + 0.85 * r.weight_kg
        assert base - 0.005 <= r.shipping_cost <= base + 120.005


def test_same_rows_at_any_partition_count(spark, region_map):
    a = synth.generate_shipments(spark, region_map, 2000, seed=3, partitions=1).collect()
    b = synth.generate_shipments(spark, region_map, 2000, seed=3, partitions=7).collect()
    c = synth.generate_shipments(spark, region_map, 2000, seed=4, partitions=7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_package_ids_are_never_cut(spark):
    got = spark.range(1234567, 1234568).select(synth.package_ids(F.col("id"))).first()[0]
    assert got == "PKG-1234567"
    assert spark.range(1, 2).select(synth.package_ids(F.col("id"))).first()[0] == "PKG-000001"


def test_cyclic_table(spark):
    rows = synth.cyclic_shipments(spark, ["EU_NORTH", "EU_SOUTH", "EU_WEST"]).collect()
    assert rows[0].package_id == "PKG-0" and rows[4].region == "EU_SOUTH" and rows[51].shipping_cost == 11
    totals = {}
    for r in rows:
        totals[r.region] = totals.get(r.region, 0) + r.shipping_cost
    assert totals == {"EU_NORTH": 11523, "EU_SOUTH": 11497, "EU_WEST": 11480}


def test_invoice_totals_on_the_cyclic_table(spark):
    from cargolake.operators import pricing

    table = synth.cyclic_shipments(spark, ["EU_NORTH", "EU_SOUTH", "EU_WEST"])
    rates = pricing.rate_table(spark, [("EU_NORTH", 5.50), ("EU_SOUTH", 4.20), ("EU_WEST", 6.10)])
    lines = pricing.invoice_lines(table, rates)
    got = {r.region: r for r in pricing.invoice_totals(lines, "region", "shipments").collect()}
    assert got["EU_NORTH"].shipments == 334 and got["EU_NORTH"].surcharge_total == pytest.approx(1837.0)
    assert got["EU_SOUTH"].invoice_total == pytest.approx(12895.6)
    assert got["EU_WEST"].base_total == pytest.approx(11480) and got["EU_WEST"].invoice_total == pytest.approx(13511.3)


# Made-up rows for the test: commas, quotes, line breaks, trailing spaces,
# non-ASCII letters and nulls, which the CSV dialect must carry unchanged.
AWKWARD = [
    ("PKG-000001", "Lunnvik, Upper", 'Say "hi"', "EU_WEST", "Delayed ", 1.25, 4.71),
    ("PKG-000002", "Kraków", "multi\nline", None, None, None, None),
    ("PKG-000002", "Kraków", "multi\nline", None, None, None, None),
    ("PKG-1234567", " Gdańsk ", "Nová Brynea", "EU_NORTH", "delayed", 75.0, 18825.0),
]


@pytest.mark.parametrize("fmt", ["csv", "parquet", "both"])
def test_export_round_trip(spark, scratch_dir, fmt):
    df = spark.createDataFrame(AWKWARD, SHIPMENT_HISTORY)
    out = os.path.join(scratch_dir, f"export-{fmt}")
    for _ in range(2):
        written = files.export_shipments(df, out, fmt)
    readers = {"csv": files.read_shipment_csv, "parquet": files.read_shipment_parquet}
    for kind, path in written.items():
        back = readers[kind](spark, path)
        assert back.columns == SHIPMENT_HISTORY.fieldNames()
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)
    if kind == "csv":
        header = [f for f in os.listdir(written["csv"]) if f.endswith(".csv")]
        with open(os.path.join(written["csv"], header[0]), encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == ",".join(SHIPMENT_HISTORY.fieldNames())


def test_csv_read_rejects_swapped_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "swapped.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("package_id,origin_city,destination_city,region,status,shipping_cost,weight_kg\n")
        fh.write("PKG-1,A,B,EU_WEST,Delayed,10.0,1.0\n")
    with pytest.raises(Exception):
        files.read_shipment_csv(spark, path).collect()


def test_csv_ingest_into_catalog_table(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, SHIPMENT_HISTORY)
    written = files.export_shipments(df, os.path.join(scratch_dir, "ingest-src"), "csv")
    table = files.ingest_shipment_csv(
        spark, written["csv"], "landing.shipments_csv", location=os.path.join(scratch_dir, "landing-table")
    )
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(AWKWARD, key=repr)
    assert spark.catalog.tableExists("landing.shipments_csv")


def test_cluster_smoke_check(spark):
    from cargolake.operators.reports import cluster_smoke_check

    assert cluster_smoke_check(spark) == 9

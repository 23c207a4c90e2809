"""Hand-built rows for nulls, ties, case, unrated regions and ordering."""

from __future__ import annotations

import pytest

from cargolake.operators import pricing, regions, reports
from cargolake.schemas import CITIES, FUEL_INDEX, REGION_MEMBERS, SHIPMENT_HISTORY

# Made-up parcels for the test, each row exercising one rule.
EDGE_ROWS = [
    ("PKG-000001", "Paris", "Oslo", "EU_NORTH", "Delayed", 1.0, 10.0),
    ("PKG-000002", "Paris", "Rome", "EU_SOUTH", "Delayed", 2.0, 20.5),
    ("PKG-000003", "Kraków", "London", "EU_WEST", "Delayed", 0.25, 12.34),
    ("PKG-000004", "Kraków", "Istanbul", "EU_NORTH", "Delayed", 3.0, None),
    ("PKG-000005", "Novi Sad", "Madrid", "EU_SOUTH", "Delivered", 75.0, 188.25),
    ("PKG-000006", "Oslo", "Paris", "EU_WEST", "delayed", 4.0, 30.0),
    ("PKG-000007", "Rome", "Atlantis", "EU_EAST", "In-Transit", 5.0, 40.0),
    ("PKG-000008", None, "Riga", None, "Delayed", 6.0, 50.0),
]
RATES = [("EU_NORTH", 5.5), ("EU_SOUTH", 4.2), ("EU_WEST", 6.1)]


@pytest.fixture()
def shipments(spark):
    return spark.createDataFrame(EDGE_ROWS, SHIPMENT_HISTORY)


@pytest.fixture()
def rates(spark):
    return spark.createDataFrame(RATES, FUEL_INDEX)


def test_delay_report_order_nulls_and_case(shipments):
    rows = [tuple(r) for r in reports.delayed_by(shipments, "origin_city").collect()]
    assert rows == [("Kraków", 2, 12.34), ("Paris", 2, 15.25), (None, 1, 50.0)]


def test_invoice_lines_drop_unrated_and_null_regions(shipments, rates):
    lines = {r.package_id: r.total_invoice for r in pricing.invoice_lines(shipments, rates).collect()}
    assert sorted(lines) == [f"PKG-00000{i}" for i in range(1, 7)]
    assert lines["PKG-000004"] is None
    assert lines["PKG-000003"] == pytest.approx(18.44)
    assert lines["PKG-000005"] == pytest.approx(192.45)


def test_duplicate_rate_bills_twice(spark, shipments):
    doubled = spark.createDataFrame(RATES + [("EU_WEST", 7.0)], FUEL_INDEX)
    assert pricing.invoice_lines(shipments, doubled).count() == 8
    problems = pricing.rate_key_problems(doubled).collect()
    assert [(p.region, p.rate_rows, p.rates) for p in problems] == [("EU_WEST", 2, [6.1, 7.0])]


def test_invoice_by_region_sums_skip_nulls(shipments, rates):
    lines = pricing.invoice_lines(shipments, rates)
    got = {r.region: r for r in pricing.invoice_totals(lines, "region", "shipments").collect()}
    north = got["EU_NORTH"]
    assert (north.shipments, north.base_total, north.surcharge_total, north.invoice_total) == (
        2, pytest.approx(10.0), pytest.approx(11.0), pytest.approx(15.5))


def test_what_if_difference_is_delta_times_priced(shipments, rates):
    lines = pricing.invoice_lines(shipments, rates)
    for r in pricing.surcharge_what_if(lines, delta=-0.25).collect():
        assert r.difference == pytest.approx(-0.25 * r.priced)


def test_top_lanes_rank_and_ties(spark):
    rows = [("PKG-1", "B", "C", "X", "Delayed", 1.0, 1.0), ("PKG-2", "A", "C", "X", "Delayed", 1.0, 1.0),
            ("PKG-3", "A", "B", "X", "Delayed", 1.0, 1.0), ("PKG-4", "A", "B", "X", "Delayed", 1.0, 1.0),
            ("PKG-5", None, "B", "X", "Delayed", 1.0, 1.0), ("PKG-6", "C", "D", "X", "Delivered", 1.0, 1.0)]
    df = spark.createDataFrame(rows, SHIPMENT_HISTORY)
    got = [tuple(r) for r in reports.top_delayed_lanes(df, k=2).collect()]
    assert got == [(1, "A", "B", 2), (2, "A", "C", 1)]


def test_region_map_precedence_and_strict_assignment(spark):
    cities = spark.createDataFrame([(1, "Paris", "FR"), (2, "Rome", "IT"), (3, "Oslo", "NO")], CITIES)
    members = spark.createDataFrame(
        [("EU_WEST", "Paris"), ("EU_SOUTH", "Paris"), ("EU_SOUTH", "Rome"), ("EU_WEST", "Atlantis")],
        REGION_MEMBERS,
    )
    mapping = {r.city: r.region for r in regions.build_region_map(cities, members).collect()}
    assert mapping == {"Paris": "EU_WEST", "Rome": "EU_SOUTH", "Oslo": "EU_NORTH"}
    problems = {(r.city, r.problem) for r in regions.region_list_problems(cities, members).collect()}
    assert problems == {("Paris", "overlap"), ("Atlantis", "extra")}
    with pytest.raises(Exception, match="Paris|Atlantis"):
        regions.region_list_problems(cities, members, strict=True).count()
    clean = spark.createDataFrame([("EU_SOUTH", "Rome")], REGION_MEMBERS)
    assert regions.region_list_problems(cities, clean, strict=True).count() == 0

    ships = spark.createDataFrame(
        [("PKG-1", "Rome", "paris", "EU_WEST", "Delayed", 1.0, 1.0),
         ("PKG-2", "Rome", "Oslo", "EU_NORTH", "Delayed", 1.0, 1.0),
         ("PKG-3", "Rome", None, None, "Delayed", 1.0, 1.0)], SHIPMENT_HISTORY)
    region_map = regions.build_region_map(cities, members)
    assigned = {r.package_id: (r.assigned_region, r.known_destination)
                for r in regions.assign_regions(ships, region_map).collect()}
    assert assigned == {"PKG-1": (None, False), "PKG-2": ("EU_NORTH", True), "PKG-3": (None, False)}
    with pytest.raises(Exception, match="paris"):
        regions.assign_regions(ships, region_map, strict=True).count()
    known_only = ships.where("destination_city IS NULL OR destination_city = 'Oslo'")
    assert regions.assign_regions(known_only, region_map, strict=True).count() == 2


def test_set_helpers(spark):
    universe = spark.createDataFrame([("A",), ("B",), ("C",)], "city string")
    west = spark.createDataFrame([("A", "EU_WEST")], "city string, region string")
    rest = regions.unassigned_members(universe, west, "EU_NORTH").collect()
    assert {(r.city, r.region) for r in rest} == {("B", "EU_NORTH"), ("C", "EU_NORTH")}
    mapping = spark.createDataFrame([("A",), ("B",), ("Z",)], "city string")
    gaps = {(r.city, r.gap) for r in regions.coverage_gaps(universe, mapping).collect()}
    assert gaps == {("C", "missing"), ("Z", "extra")}


def test_rates_are_broadcast(shipments, rates):
    plan = pricing.invoice_lines(shipments, rates)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_weight_bands_and_tariff_band(spark):
    rows = [("P1", "A", "B", "R", "Delayed", 0.25, 4.71), ("P2", "A", "B", "R", "Delivered", 75.0, 188.25),
            ("P3", "A", "B", "R", "Delivered", 9999.99, 1.0), ("P4", "A", "B", "R", "Delivered", None, 1.0),
            ("P5", "A", "B", "R", "Delivered", 10.0, 200.0)]
    df = spark.createDataFrame(rows, SHIPMENT_HISTORY)
    bands = {r.band_start_kg: r.parcels for r in reports.weight_band_profile(df).collect()}
    assert bands == {0: 1, 70: 1, None: 2, 10: 1}
    flagged = sorted(r.package_id for r in reports.tariff_violations(df).collect())
    assert flagged == ["P3", "P5"]


def test_invoice_sample_is_a_sub_multiset_of_the_lines(shipments, rates):
    from collections import Counter

    lines = pricing.invoice_lines(shipments, rates)
    all_lines = Counter(map(tuple, lines.collect()))
    for limit in (3, 10):
        sample = pricing.invoice_sample(lines, limit).collect()
        assert len(sample) == min(limit, sum(all_lines.values()))
        assert not Counter(map(tuple, sample)) - all_lines


def test_repeatable_sample_is_a_top_k(shipments, rates):
    lines = pricing.invoice_lines(shipments, rates)
    first = [tuple(r) for r in pricing.invoice_sample(lines, 3, repeatable=True).collect()]
    assert [r[0] for r in first] == ["PKG-000001", "PKG-000002", "PKG-000003"]
    plan = pricing.invoice_sample(lines, 3, repeatable=True)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_round_money_is_half_up_on_the_decimal_value(spark):
    from cargolake.functions.columns import round_money

    df = spark.createDataFrame([(2.675,), (1.005,), (-0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_money("x")).collect()] == [2.68, 1.01, -0.13, None]

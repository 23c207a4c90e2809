"""Routes, hubs, common chains and silences against plain versions, on made-up networks."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolake.operators import network, outages
from cargolake.schemas import PARCEL_EVENTS

LEGS = "from_city string, to_city string, legs long, micros long"
HOUR = 3_600_000_000


def random_legs(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    names = "abcdefghijkl"[: rng.randint(3, 12)]
    pairs = {(rng.choice(names), rng.choice(names)) for _ in range(3 * len(names))}
    return [(a, b, n := rng.randint(1, 9), n * HOUR * rng.randint(0, 30)) for a, b in sorted(pairs) if a != b]


@pytest.mark.parametrize("seed", range(4))
def test_routes_are_the_fastest(spark, seed):
    legs = random_legs(seed)
    hours = {(a, b): micros / n / HOUR for a, b, n, micros in legs}
    names = {name for pair in hours for name in pair}
    best = dict(hours)
    for via in names:
        for a in names:
            for b in names - {a}:
                total = best.get((a, via), float("inf")) + best.get((via, b), float("inf"))
                if total < best.get((a, b), float("inf")):
                    best[a, b] = total
    got = network.fastest_routes(spark.createDataFrame(legs, LEGS)).collect()
    assert {(r.origin_city, r.destination_city): pytest.approx(r.hours) for r in got} == best
    for r in got:
        assert (r.route[0], r.route[-1]) == (r.origin_city, r.destination_city) and len(set(r.route)) == len(r.route)
        assert sum(hours[leg] for leg in zip(r.route, r.route[1:])) == pytest.approx(r.hours)


@pytest.mark.parametrize("seed", range(3))
def test_importance_solves_its_equation(spark, seed):
    legs = [*random_legs(seed), ("a", "dead end", 3, 0)]
    names = sorted({name for a, b, *_ in legs for name in (a, b)})
    n, damping = len(names), 0.85
    leaving = defaultdict(int)
    for a, _, count, _ in legs:
        leaving[a] += count
    moves = np.zeros((n, n))
    for a, b, count, _ in legs:
        moves[names.index(b), names.index(a)] = count / leaving[a]
    for i, name in enumerate(names):
        if not leaving[name]:
            moves[:, i] = 1 / n
    want = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
    got = {r.city: r for r in network.hub_importance(spark.createDataFrame(legs, LEGS), damping).collect()}
    assert [got[name].importance for name in names] == pytest.approx(list(want), rel=1e-4)
    assert {name: r.legs_out for name, r in got.items()} == {name: leaving[name] for name in names}
    assert network.hub_importance(spark.createDataFrame([], LEGS)).count() == 0


def scans(spark, rows):
    """Scans from (event_id, package, city, hours after the start)."""
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=h) for *_, h in rows]
    return spark.createDataFrame([(i, p, "In-Transit", c, t, t, None, None) for (i, p, c, _), t in zip(rows, times)], PARCEL_EVENTS)


def test_frequent_routes_match_counting(spark):
    rng, rows, follows = random.Random(6), [], defaultdict(set)
    for parcel in range(120):
        stops = [rng.choice(["Lund", "lund ", "Brno", "Graz", "Nowhere", None]) for _ in range(rng.randint(1, 6))]
        rows += [(10 * parcel + i, f"P{parcel}", city, i // 2) for i, city in enumerate(stops)]
        known = [{"lund ": "Lund", "Nowhere": None}.get(c, c) for c in stops]
        known = [c for c in known if c]
        for size in range(2, len(known) + 1):
            for route in combinations(known, size):
                if all(a != b for a, b in zip(route, route[1:])):
                    follows[route].add(parcel)
    cities = spark.createDataFrame([("Lund",), ("Brno",), ("Graz",)], "city string")
    events = scans(spark, rows + rows[:50])
    for share in (0.05, 0.2):
        got = {tuple(r.route): r.parcels for r in network.frequent_routes(events, cities, share).collect()}
        assert got == {route: len(p) for route, p in follows.items() if len(p) >= max(2, share * 120)}
    assert network.frequent_routes(events.limit(0), cities).count() == 0


def test_longer_routes_are_found_without_moving_scans(spark):
    cities = spark.createDataFrame([("Lund",), ("Brno",)], "city string")
    events = scans(spark, [(1, "P1", "Lund", 0), (2, "P1", "Brno", 1), (3, "P2", "Brno", 2)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        stops = network.city_stops(events, cities).persist()
        follows = stops.groupBy("package_id", F.array("city").alias("route")).agg(F.min("at").alias("done")).persist()
        routes = F.broadcast(follows.select("route").distinct().checkpoint())
        longer = network._one_city_longer(follows, stops, routes)
        assert [(r.package_id, r.route) for r in longer.collect()] == [("P1", ["Lund", "Brno"])]
        plan = longer._jdf.queryExecution().executedPlan().toString()
        # Shuffles that took place stand below their stage; the only one by parcel is that of city_stops.
        shuffles = re.findall(r"ShuffleQueryStage \d+\n[ :+-]*Exchange hashpartitioning\(package_id[^)]*\), (\w+)", plan)
        assert set(shuffles) == {"REPARTITION_BY_NUM"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.catalog.clearCache()


def test_planted_silence_is_found_and_steady_hours_are_not(spark):
    weeks, gap = 7, range(6 * 168 + 30, 6 * 168 + 42)
    rows = [(2 * h + i, "P", city, h) for h in range(weeks * 168) for i, city in enumerate(["Lund", "Brno"]) if city == "Brno" or h not in gap]
    cities = spark.createDataFrame([("Lund",), ("Brno",)], "city string")
    hourly = outages.hourly_scans(scans(spark, rows), cities)
    (found,) = outages.silences(hourly).withColumn("since", F.unix_seconds("silent_from")).collect()
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc) + dt.timedelta(hours=gap.start)
    assert (found.city, found.silent_hours, found.expected_scans, found.since) == ("Lund", 12, 12.0, start.timestamp())
    assert outages.silences(hourly.limit(0)).count() == 0

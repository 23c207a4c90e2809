"""Approximate, sampled, graph and model jobs checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import duckdb
import pytest

from cargolake.functions.names import normal_form
from cargolake.operators import approx
from cargolake.plans import analytics_jobs as aj
from cargolake.plans import scan_jobs as cj
from cargolake.plans import shipment_jobs as sj
from cargolake.schemas import SHIPMENT_HISTORY
from cargolake.sources.tables import table_path


def _rows(data_dir: str, table: str) -> list[tuple]:
    return duckdb.sql(f"SELECT * FROM read_parquet('{table_path(data_dir, table)}')").fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, folder, request):
    data = request.getfixturevalue(folder)
    exact: dict = defaultdict(set)
    scans: Counter = Counter()
    for r in _rows(data, "parcel_events"):
        exact[r[3]].add(r[1])
        scans[r[3]] += 1
    got = {r.city: r for r in cj.approx_distinct_parcels_by_city(spark, data).collect()}
    assert set(got) == set(exact)
    for city, ids in exact.items():
        assert abs(got[city].parcels_est - len(ids)) <= 0.05 * len(ids)
        assert got[city].scans == scans[city]


def test_quantiles_within_rank_error(spark, odd):
    costs: dict = defaultdict(list)
    for r in _rows(odd, "shipment_history"):
        if r[6] is not None:
            costs[r[3]].append(r[6])
    for row in aj.approx_cost_quantiles_by_region(spark, odd).collect():
        values = sorted(costs[row.region])
        assert row.parcels == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(x < v for x in values) / len(values)
            at_or_below = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_lanes_match_exact_counts(spark):
    rows = [(f"P{i}", "A", "B", "R", "Delivered", 1.0, 1.0) for i in range(60)]
    rows += [(f"Q{i}", "C", f"D{i}", "R", "Delivered", 1.0, 1.0) for i in range(300)]
    rows += [("N1", None, "B", "R", "Delivered", 1.0, 1.0)]
    df = spark.createDataFrame(rows, SHIPMENT_HISTORY)
    got = {(r.origin_city, r.destination_city): r.parcels_est for r in approx.heavy_lanes(df).collect()}
    assert got == {("A", "B"): 60}


def test_stratified_sample_bounds_and_partition_independence(spark, odd):
    fractions = {"EU_NORTH": 0.3, "EU_WEST": 0.05}
    a = aj.stratified_shipment_sample(spark, odd, seed=11, fractions=fractions, default_fraction=0.2)
    rows = a.collect()
    b = aj.stratified_shipment_sample(spark, odd, seed=11, fractions=fractions, default_fraction=0.2)
    assert sorted(map(tuple, b.repartition(7).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    population = Counter(r[3] for r in _rows(odd, "shipment_history"))
    kept = Counter(r.region for r in rows)
    for region, n in population.items():
        f = fractions.get(region, 0.2)
        assert abs(kept[region] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    full = Counter(map(tuple, _rows(odd, "shipment_history")))
    assert all(full[k] >= c for k, c in Counter(map(tuple, rows)).items())
    other = aj.stratified_shipment_sample(spark, odd, seed=12, fractions=fractions, default_fraction=0.2)
    assert sorted(map(tuple, other.collect()), key=repr) != sorted(map(tuple, rows), key=repr)


def test_components_match_union_find(spark, odd):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in _rows(odd, "shipment_history"):
        for c in (r[1], r[2]):
            if c is not None:
                find(c)
        if r[1] is not None and r[2] is not None:
            a, b = find(r[1]), find(r[2])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.city: (r.component, r.component_size) for r in aj.lane_network_components(spark, odd).collect()}
    assert got == expected


def test_components_on_a_long_chain_and_isolated_cities(spark):
    from cargolake.operators.graph import connected_components

    # Made-up lanes for the test: a 300-city chain, a 2-city island, a city
    # seen only next to a missing partner and a self-loop.
    names = [f"C{i:03d}" for i in range(300)]
    rows = [(f"P{i}", names[i + 1], names[i], "R", "Delivered", 1.0, 1.0) for i in range(299)]
    rows += [("Q1", "Zed", "Yan", "R", "Delivered", 1.0, 1.0), ("Q2", "Solo", None, "R", "Delivered", 1.0, 1.0)]
    rows += [("Q3", "Loop", "Loop", "R", "Delivered", 1.0, 1.0)]
    got = {r.city: (r.component, r.component_size) for r in connected_components(
        spark.createDataFrame(rows, SHIPMENT_HISTORY)).collect()}
    assert all(got[n] == ("C000", 300) for n in names)
    assert got["Zed"] == ("Yan", 2) and got["Solo"] == ("Solo", 1) and got["Loop"] == ("Loop", 1)


def test_hops_match_breadth_first_search(spark, sf001):
    edges: dict = defaultdict(set)
    origins: Counter = Counter()
    for r in _rows(sf001, "shipment_history"):
        if r[1] is not None:
            origins[r[1]] += 1
        if r[1] is not None and r[2] is not None:
            edges[r[1]].add(r[2])
    source = min(origins, key=lambda c: (-origins[c], c))
    dist = {source: 0}
    todo = deque([source])
    while todo:
        c = todo.popleft()
        for d in edges[c]:
            if d not in dist:
                dist[d] = dist[c] + 1
                todo.append(d)
    got = {r.city: r.hops for r in aj.lane_hop_distance(spark, sf001).collect()}
    assert got == dist


def test_city_name_cleanup_matches_python(spark, odd):
    known = sorted({r[1] for r in _rows(odd, "cities")})
    by_norm: dict = defaultdict(set)
    for k in known:
        by_norm[normal_form(k)].add(k)
    raw = {r[1] for r in _rows(odd, "shipment_history")} | {r[2] for r in _rows(odd, "shipment_history")}
    raw |= {r[3] for r in _rows(odd, "parcel_events")}
    raw.discard(None)
    got = {r.raw_city: (r.city, r.changed) for r in sj.city_name_cleanup(spark, odd).collect()}
    assert set(got) == raw
    for name in raw:
        if name in known:
            want = name
        else:
            cands = by_norm.get(normal_form(name), set())
            want = next(iter(cands)) if len(cands) == 1 else None
        assert got[name] == (want, want is not None and want != name), name
    assert any(changed for _, changed in got.values())


def test_name_normal_form_laws():
    # Made-up spellings of one city name, for the test.
    assert normal_form("  KRAKÓW ") == normal_form("kraków") == normal_form("Kraków")
    assert normal_form("Straße") == normal_form("STRASSE")


def test_tariff_fit_recovers_a_planted_line(spark):
    rows = [(f"P{i}", "A", "B", "R", "Delivered", 1.0 + i % 50, 10.0 + 2.0 * (1.0 + i % 50)) for i in range(500)]
    rows.append(("X", "A", "B", "Q", "Delivered", 5.0, 1.0))
    df = spark.createDataFrame(rows, SHIPMENT_HISTORY)
    from cargolake.operators.models import tariff_fit

    fits = {r.region: r for r in tariff_fit(df).collect()}
    assert set(fits) == {"R"}
    assert fits["R"].slope == pytest.approx(2.0) and fits["R"].intercept == pytest.approx(10.0)
    assert fits["R"].rmse == pytest.approx(0.0, abs=1e-6)


def test_delay_model_learns_a_planted_lane(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from cargolake.operators.models import score_delay_risk, train_delay_model

    rows = []
    for i in range(2000):
        lane = i % 4
        status = "Delayed" if lane == 0 or (lane != 0 and i % 23 == 0) else "Delivered"
        rows.append((f"P{i}", f"O{lane}", f"D{lane}", "R", status, 1.0 + i % 70, 20.0 + i % 90))
    df = spark.createDataFrame(rows, SHIPMENT_HISTORY)
    train, held_out = df.where(F.abs(F.hash("package_id")) % 5 != 0), df.where(F.abs(F.hash("package_id")) % 5 == 0)
    scored = score_delay_risk(train_delay_model(train), held_out).join(
        held_out.select("package_id", (F.col("status") == "Delayed").cast("double").alias("label")), "package_id"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(scored)
    assert auc > 0.9


def test_transit_forecast_beats_the_mean_on_held_out_parcels(spark):
    from cargolake.operators.models import forecast_transit, train_transit_model

    schema = "package_id string, origin_city string, destination_city string, weight_kg double, transit_hours double"
    rows = []
    for i in range(1200):
        lane, weight = i % 4, 1.0 + i % 61
        weight = 9999.99 if i % 50 == 7 else None if i % 50 == 9 else weight
        hours = 10.0 + 25.0 * lane + 0.2 * (1 + i % 61) + i % 7
        rows.append((f"P{i}", f"O{lane}", f"D{lane}" if lane else None, weight, hours))
    train, held_out = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    model = train_transit_model(spark.createDataFrame(train + [("P", "O1", "D1", 3.0, None)], schema))
    scored = forecast_transit(model, spark.createDataFrame(held_out, schema)).collect()
    assert len(scored) == len(held_out)
    judged = [r for r in scored if r.weight_kg is None or r.weight_kg < 100]
    mean = sum(r[4] for r in train) / len(train)
    error = sum((r.predicted_transit_hours - r.transit_hours) ** 2 for r in judged)
    assert error < 0.1 * sum((mean - r.transit_hours) ** 2 for r in judged)

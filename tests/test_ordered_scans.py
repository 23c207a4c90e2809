"""Sessions and transitions on a parcel with very many scans, against Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cargolake.operators import events
from cargolake.schemas import PARCEL_EVENTS

BASE = dt.datetime(2026, 1, 1)


def _feed():
    # Made-up scans for the test: one parcel with thousands of scans (gaps of
    # minutes to days, exact 48-hour gaps, equal times) plus a normal parcel.
    rng = random.Random(5)
    rows, t, eid = [], 0.0, 0
    statuses = ["In-Transit", "Delayed", "Delivered"]
    for _ in range(3000):
        t += rng.choice([0.0, 0.01, 0.5, 3.0, 20.0, 48.0, 49.0, 100.0])
        eid += 1
        status = rng.choice(statuses)
        rows.append((eid, "HOT", status, "X", BASE + dt.timedelta(hours=t), BASE + dt.timedelta(hours=t + 1), None, None))
        if rng.random() < 0.05:
            rows.append(rows[-1][:5] + (BASE + dt.timedelta(hours=t + 2), None, None))
    rows.append((10_000, "P1", "In-Transit", "A", BASE, BASE, None, None))
    rows.append((10_001, "P1", "Delivered", "B", BASE + dt.timedelta(hours=50), BASE, None, None))
    return rows


def test_first_received_copy_counts_on_both_paths(spark):
    # Made-up scans for the test: copies of one scan that name different statuses and cities.
    hour = dt.timedelta(hours=1)
    rows = [
        (1, "P", "In-Transit", "A", BASE, BASE, None, None),
        (2, "P", "Delayed", "B", BASE + hour, BASE + 3 * hour, None, None),
        (2, "P", "Delivered", "C", BASE + hour, BASE + 2 * hour, None, None),
    ]
    df = spark.createDataFrame(rows, PARCEL_EVENTS)
    for hot in (None, df.select("package_id").distinct()):
        assert [tuple(r) for r in events.status_transitions(df, hot).collect()] == [("In-Transit", "Delivered", 1, 1)]
        assert [r.scans for r in events.event_sessions(df, hot=hot).collect()] == [2]
        assert [tuple(r) for r in events.leg_transit_profile(df, hot).collect()] == [("A", "C", 1, 0, 1.0, 1.0, 1.0)]


def _expected(rows):
    scans = {}
    for r in rows:
        scans[(r[1], r[0])] = (r[4], r[0], r[2])
    by_parcel = {}
    for (pkg, _), v in scans.items():
        by_parcel.setdefault(pkg, []).append(v)
    sessions, transitions = {}, Counter()
    parcels = {}
    for pkg, vs in by_parcel.items():
        vs.sort()
        no = 0
        for i, (t, _, status) in enumerate(vs):
            if i == 0 or (t - vs[i - 1][0]) > dt.timedelta(hours=48):
                no += 1
            s = sessions.setdefault((pkg, no), [t, t, 0])
            s[1] = t
            s[2] += 1
            if i:
                key = (vs[i - 1][2], status)
                transitions[key] += 1
                parcels.setdefault(key, set()).add(pkg)
    return sessions, transitions, parcels


@pytest.mark.parametrize("path", ["per_parcel", "per_hour"])
def test_hot_parcel_sessions_and_transitions(spark, path):
    rows = _feed()
    df = spark.createDataFrame(rows, PARCEL_EVENTS)
    hot = None
    if path == "per_hour":
        hot = events.hot_parcels(df, min_scans=1000, fraction=0.5)
        assert [r.package_id for r in hot.collect()] == ["HOT"]
    want_sessions, want_transitions, want_parcels = _expected(rows)
    got = {
        (r.package_id, r.session_no): [r.started_at, r.ended_at, r.scans]
        for r in events.event_sessions(df, hot=hot).collect()
    }
    assert got == want_sessions
    trans = {
        (r.from_status, r.to_status): (r.transitions, r.parcels)
        for r in events.status_transitions(df, hot=hot).collect()
    }
    assert trans == {k: (v, len(want_parcels[k])) for k, v in want_transitions.items()}

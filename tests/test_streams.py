"""Streaming jobs on a hand-built feed: redelivery, late scans, restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from cargolake.schemas import PARCEL_EVENTS
from cargolake.streaming import scan_streams


def _ts(h: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)


# Made-up scans for the test: (event_id, package, status, city, event hour, received hour).
FEED = [
    [(1, "P1", "In-Transit", "A", 0, 0.1), (2, "P1", "Delayed", "B", 5, 5.1), (2, "P1", "Delayed", "B", 5, 5.1)],
    [(3, "P2", "In-Transit", "A", 6, 6.2), (2, "P1", "Delayed", None, 5, 9.0), (4, "P1", "Delivered", "C", 30, 30.5)],
    [(5, "P1", "Delayed", "B", 20, 80.0), (6, "P2", "Delayed", None, 70, 81.0), (3, "P2", "In-Transit", "A", 6, 82.0)],
]


def _write_feed_file(spark, folder: str, i: int, rows) -> None:
    data = [(e, p, s, c, _ts(t), _ts(r), "SCN-1", None) for e, p, s, c, t, r in rows]
    path = os.path.join(folder, f"part-{i:03d}")
    spark.createDataFrame(data, PARCEL_EVENTS).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + i * 60,) * 2)


@pytest.fixture()
def run_dir(scratch_dir):
    path = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(os.path.join(path, "feed"))
    return path


def _feed_glob(run_dir):
    return os.path.join(run_dir, "feed", "*")


def _drop_last_commit(checkpoint: str) -> None:
    """Simulate a crash after a batch wrote its output but before it committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_event_ingest_keeps_each_scan_once_across_restarts(spark, run_dir):
    table, ckpt = os.path.join(run_dir, "events"), os.path.join(run_dir, "ckpt")
    for i, rows in enumerate(FEED):
        _write_feed_file(spark, os.path.join(run_dir, "feed"), i, rows)
        scan_streams.start_event_ingest(spark, _feed_glob(run_dir), table, ckpt).awaitTermination()
        if i == 1:
            _drop_last_commit(ckpt)
    scan_streams.start_event_ingest(spark, _feed_glob(run_dir), table, ckpt).awaitTermination()
    got = {r.event_id: r for r in scan_streams.ingested_events(spark, table).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[2].city == "B" and got[2].received_at == _ts(5.1)
    assert got[3].received_at == _ts(6.2)


def test_only_redelivered_scans_are_grouped(spark):
    rows = [(e, p, s, c, _ts(t), _ts(r), "SCN-1", None) for e, p, s, c, t, r in FEED[0] + FEED[1]]
    batch = spark.createDataFrame(rows, PARCEL_EVENTS)
    seen = spark.createDataFrame([(3,), (9,)], "event_id long")
    redelivered = scan_streams.redelivered_ids(batch, seen)
    assert {r.event_id: r.stored for r in redelivered.collect()} == {2: False, 3: True}
    new = sorted((r.event_id, r.received_at, str(r.event_date)) for r in scan_streams.new_scans(batch, redelivered).collect())
    assert new == [(1, _ts(0.1), "2026-03-01"), (2, _ts(5.1), "2026-03-01"), (4, _ts(30.5), "2026-03-02")]


def _table() -> str:
    return f"shipping.stream_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_status_stream_ignores_late_old_scans(spark, run_dir, files_per_batch):
    table, root, ckpt = _table(), os.path.join(run_dir, "it's versions"), os.path.join(run_dir, "ckpt")
    for i, rows in enumerate(FEED):
        _write_feed_file(spark, os.path.join(run_dir, "feed"), i, rows)
        if files_per_batch is None:
            scan_streams.start_status_stream(spark, _feed_glob(run_dir), table, root, ckpt).awaitTermination()
            assert scan_streams.current_status(spark, table).count() == min(i + 1, 2)
            _drop_last_commit(ckpt)
    scan_streams.start_status_stream(
        spark, _feed_glob(run_dir), table, root, ckpt, max_files_per_trigger=files_per_batch
    ).awaitTermination()
    got = {r.package_id: (r.status, r.city, r.event_id) for r in scan_streams.current_status(spark, table).collect()}
    assert got == {"P1": ("Delivered", "C", 4), "P2": ("Delayed", None, 6)}


def test_running_counts_count_copies_once(spark, run_dir):
    root, ckpt, hourly_ckpt = (os.path.join(run_dir, x) for x in ("versions", "ckpt", "hourly_ckpt"))
    table, hourly_table = _table(), _table()
    for i, rows in enumerate(FEED):
        _write_feed_file(spark, os.path.join(run_dir, "feed"), i, rows)
        scan_streams.start_delayed_scans_by_city(spark, _feed_glob(run_dir), table, root, ckpt).awaitTermination()
        scan_streams.start_hourly_city_scans(spark, _feed_glob(run_dir), hourly_table, root, hourly_ckpt).awaitTermination()
        _drop_last_commit(ckpt)
        _drop_last_commit(hourly_ckpt)
    scan_streams.start_delayed_scans_by_city(spark, _feed_glob(run_dir), table, root, ckpt).awaitTermination()
    got = {r.city: (r.delayed, r.last_delayed_at) for r in scan_streams.published(spark, table).collect()}
    assert got == {"B": (2, _ts(20)), None: (2, _ts(70))}
    scan_streams.start_hourly_city_scans(spark, _feed_glob(run_dir), hourly_table, root, hourly_ckpt).awaitTermination()
    hourly = {(r.window_start, r.city): (r.scans, r.delayed) for r in scan_streams.published(spark, hourly_table).collect()}
    assert hourly[(_ts(5), "B")] == (1, 1) and hourly[(_ts(6), "A")] == (1, 0)
    assert sum(s for s, _ in hourly.values()) == 7


HEADER = "package_id,origin_city,destination_city,region,status,weight_kg,shipping_cost"


def test_batch_upsert_of_current_status(spark, run_dir):
    from cargolake.plans.scan_jobs import upsert_current_status

    def scans(rows):
        data = [(e, p, st, c, _ts(t), _ts(r), "SCN-1", None) for e, p, st, c, t, r in rows]
        return spark.createDataFrame(data, PARCEL_EVENTS)

    table = f"shipping.status_{uuid.uuid4().hex[:8]}"
    root = os.path.join(run_dir, "versions")
    upsert_current_status(spark, table, scans(FEED[0] + FEED[1]), root)
    late_old = scans(FEED[2])
    first = {r.package_id: (r.status, r.event_id) for r in upsert_current_status(spark, table, late_old, root).collect()}
    again = {r.package_id: (r.status, r.event_id) for r in upsert_current_status(spark, table, late_old, root).collect()}
    assert first == again == {"P1": ("Delivered", 4), "P2": ("Delayed", 6)}


def test_watermark_closes_windows_and_drops_late_scans(spark, run_dir):
    feed = os.path.join(run_dir, "feed")
    # Made-up scans: two on time in hour 0 and a copy of one of them; later
    # scans move the watermark past hour 0, so its window is emitted; then a
    # scan for hour 0 arrives after the window closed and is dropped.
    files = [
        [(1, "P1", "In-Transit", "A", 0.1, 0.2), (2, "P2", "Delayed", "A", 0.5, 0.6), (2, "P2", "Delayed", "A", 0.5, 0.9)],
        [(3, "P3", "In-Transit", "B", 48.0, 48.1)],
        [(5, "P5", "In-Transit", "B", 60.0, 60.1)],
        [(4, "P4", "In-Transit", "A", 0.7, 61.0)],
    ]
    out, ckpt = os.path.join(run_dir, "hourly"), os.path.join(run_dir, "ckpt")
    for i, rows in enumerate(files):
        _write_feed_file(spark, feed, i, rows)
    scan_streams.start_watermarked_city_scans(
        spark, _feed_glob(run_dir), out, ckpt, lateness="6 hours", max_files_per_trigger=1
    ).awaitTermination()
    got = {(r.window_start, r.city): (r.scans, r.delayed) for r in spark.read.parquet(out).collect()}
    assert got[(_ts(0), "A")] == (2, 1)
    assert got[(_ts(48), "B")] == (1, 0)
    assert (_ts(60), "B") not in got

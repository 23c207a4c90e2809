"""Scan-feed analytics: current status, transit times, sessions and delays.

The feed redelivers scans (copies share an event_id) and delivers some of them
late.  Every operator here orders scans by ``event_time`` (then ``event_id``),
never by arrival, and collapses copies by ``event_id``.  Aggregations run
partially inside each task, so a hot key (a hub city, a massively redelivered
scan) ships one row per task.  Ordered scans are windowed per parcel; parcel
ids with a huge number of scans are found from a sample and windowed per
(parcel, hour) instead, chained across hours, so no parcel is one task.
Where copies of a scan differ, the one received first counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.columns import (
    DELAYED,
    DELIVERED,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hours_between,
    row_hashes,
    week_start,
)
from cargolake.operators.joins import bounded_broadcast


def _latest_first_copy():
    """Sort key for "latest scan": greatest event_time, then event_id, then
    the earliest delivered copy of that scan (its values are the scan's)."""
    return F.struct(
        "event_time",
        "event_id",
        (-F.unix_micros("received_at")).alias("first_copy"),
        "status",
        "city",
    )


def latest_copies(events: DataFrame) -> DataFrame:
    """Per parcel, its latest scan by (event_time, event_id), with the arrival
    of the copy that supplies the values.

    ``max`` over a struct orders by its fields left to right; it aggregates
    partially inside each task, so only one row per parcel and task moves.
    The result can be merged with more scans by applying this again.
    """
    return (
        events.groupBy("package_id")
        .agg(F.max(_latest_first_copy()).alias("s"))
        .select(
            "package_id",
            "s.status",
            "s.city",
            "s.event_time",
            "s.event_id",
            F.timestamp_micros(-F.col("s.first_copy")).alias("received_at"),
        )
    )


def latest_scans(events: DataFrame) -> DataFrame:
    """Per parcel, status, city, event_time and event_id of its latest scan."""
    return latest_copies(events).drop("received_at")


def distinct_scans(events: DataFrame) -> DataFrame:
    """One row per event_id: (package_id, event_id, event_time, status, city,
    arrived_at), where ``arrived_at`` is the earliest delivery of the scan."""
    return events.groupBy("event_id").agg(
        F.min(F.struct("received_at", "package_id", "event_time", "status", "city")).alias("s")
    ).select(
        F.col("s.package_id").alias("package_id"),
        "event_id",
        F.col("s.event_time").alias("event_time"),
        F.col("s.status").alias("status"),
        F.col("s.city").alias("city"),
        F.col("s.received_at").alias("arrived_at"),
    )


def transit_times(events: DataFrame) -> DataFrame:
    """First scan, first delivery scan and transit hours of delivered parcels."""
    return (
        events.groupBy("package_id")
        .agg(
            F.min("event_time").alias("first_scan_at"),
            F.min(F.when(F.col("status") == F.lit(DELIVERED), F.col("event_time"))).alias("delivered_at"),
        )
        .where(F.col("delivered_at").isNotNull())
        .withColumn("transit_hours", hours_between("first_scan_at", "delivered_at"))
    )


def parcel_lanes(shipments: DataFrame) -> DataFrame:
    """Per parcel, the set of its distinct (origin_city, destination_city)
    lanes with both cities set.

    Grouping by package_id alone (rather than a distinct over all three
    columns) leaves the result partitioned by package_id, so the join with
    per-parcel scan facts needs no second shuffle.
    """
    return (
        shipments.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
        .groupBy("package_id")
        .agg(F.collect_set(F.struct("origin_city", "destination_city")).alias("lanes"))
    )


def transit_time_by_lane(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Mean and maximum transit hours of delivered parcels per lane."""
    return (
        transit_times(events)
        .join(parcel_lanes(shipments), "package_id", "inner")
        .select("transit_hours", F.explode("lanes").alias("lane"))
        .groupBy(
            F.col("lane.origin_city").alias("origin_city"),
            F.col("lane.destination_city").alias("destination_city"),
        )
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.avg("transit_hours").alias("avg_transit_hours"),
            F.max("transit_hours").alias("max_transit_hours"),
        )
    )


def stuck_parcels(events: DataFrame, idle_days: int = 7) -> DataFrame:
    """Undelivered parcels whose last scan is older than ``idle_days`` before
    the newest scan in the data.  The newest scan time is a scalar subquery,
    evaluated once and compared in every task."""
    as_of = events.select(F.max("event_time")).scalar()
    per_parcel = events.groupBy("package_id").agg(
        F.max(F.col("status") == F.lit(DELIVERED)).alias("delivered"),
        F.max(_latest_first_copy()).alias("s"),
    )
    cutoff = F.unix_micros(as_of) - F.lit(idle_days * MICROS_PER_DAY)
    return per_parcel.where(
        ~F.col("delivered") & (F.unix_micros(F.col("s.event_time")) < cutoff)
    ).select(
        "package_id",
        F.col("s.status").alias("last_status"),
        F.col("s.city").alias("last_city"),
        F.col("s.event_time").alias("last_event_at"),
        ((F.unix_micros(as_of) - F.unix_micros(F.col("s.event_time"))) / F.lit(float(MICROS_PER_HOUR))).alias(
            "idle_hours"
        ),
    )


# A parcel normally has a handful of scans, ordered by a window per parcel.
# A parcel id that carries a huge number of scans (a placeholder or broken
# label) is instead ordered within hour buckets, chained across hours through
# one summary row per bucket, so no task ever holds all of its scans.
ORDER_BUCKET = "hour"
# Scans of one parcel id beyond which it takes the bucketed path.
HOT_PARCEL_SCANS = 100_000
# Share of scan rows sampled to find such parcel ids.  A hot parcel missed by
# the sample only costs time: both paths give the same rows.
HOT_SAMPLE_FRACTION = 0.001


def distinct_parcel_scans(events: DataFrame, *values: str) -> DataFrame:
    """One row per (package_id, event_id): event_time and the named ``values``
    of the copy received first."""
    return (
        events.groupBy("package_id", "event_id")
        .agg(F.min(F.struct("received_at", "event_time", *values)).alias("s"))
        .select("package_id", "event_id", "s.event_time", *(f"s.{v}" for v in values))
    )


def hot_parcels(events: DataFrame, min_scans: int = HOT_PARCEL_SCANS, fraction: float = HOT_SAMPLE_FRACTION):
    """Parcel ids estimated from a sample to carry more than ``min_scans``
    scan rows, or None when there are none.  Only the sampled package_id
    column is aggregated; the result is bounded by 1 / (fraction * min_scans)
    of the sampled rows and is broadcast after a size check."""
    threshold = max(1, int(min_scans * fraction / 2))
    hot = (
        events.select("package_id")
        .sample(fraction=fraction, seed=17)
        .groupBy("package_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= threshold)
        .select("package_id")
    )
    return bounded_broadcast(hot) if hot.limit(1).count() else None


def _by_parcel() -> Window:
    return Window.partitionBy("package_id").orderBy("event_time", "event_id")


def with_predecessor(scans: DataFrame, bucket: str | None = None) -> DataFrame:
    """Add ``prev``, the values of the parcel's previous scan in (event_time,
    event_id) order, or null for its first scan.

    Without ``bucket`` the window is per parcel.  With a bucket (a
    ``date_trunc`` unit) the window is per (parcel, bucket) and the first scan
    of a bucket takes the last scan of the parcel's previous non-empty
    bucket, found with a window over one summary row per (parcel, bucket).
    """
    order = ["event_time", "event_id"]
    scan = F.struct(*order, *(c for c in scans.columns if c not in ("package_id", *order)))
    if bucket is None:
        return scans.withColumn("prev", F.lag(scan).over(_by_parcel()))
    keyed = scans.withColumn("bucket", F.date_trunc(bucket, "event_time"))
    local = Window.partitionBy("package_id", "bucket").orderBy(*order)
    keyed = keyed.withColumn("prev", F.lag(scan).over(local))
    carried = (
        keyed.groupBy("package_id", "bucket")
        .agg(F.max(scan).alias("last"))
        .withColumn("carried", F.lag("last").over(Window.partitionBy("package_id").orderBy("bucket")))
        .select("package_id", "bucket", "carried")
    )
    return (
        keyed.join(carried, ["package_id", "bucket"], "left")
        .withColumn("prev", F.coalesce("prev", "carried"))
        .drop("carried")
    )


def _session_numbers(scans: DataFrame, gap_hours: float, bucket: str | None) -> DataFrame:
    """Number the sessions of scans carrying ``prev``: running counts of
    session starts, per parcel, or per (parcel, bucket) plus the starts of
    the parcel's earlier buckets."""
    gap = F.unix_micros("event_time") - F.unix_micros(F.col("prev.event_time"))
    starts = F.when(F.col("prev").isNull() | (gap > F.lit(int(gap_hours * MICROS_PER_HOUR))), 1).otherwise(0)
    scans = scans.withColumn("starts", starts)
    running = Window.unboundedPreceding, Window.currentRow
    if bucket is None:
        return scans.withColumn("session_no", F.sum("starts").over(_by_parcel().rowsBetween(*running)).cast("int"))
    local = Window.partitionBy("package_id", "bucket").orderBy("event_time", "event_id").rowsBetween(*running)
    scans = scans.withColumn("local_no", F.sum("starts").over(local))
    earlier = Window.partitionBy("package_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        scans.groupBy("package_id", "bucket")
        .agg(F.sum("starts").alias("bucket_starts"))
        .withColumn("offset", F.coalesce(F.sum("bucket_starts").over(earlier), F.lit(0)))
        .select("package_id", "bucket", "offset")
    )
    return scans.join(offsets, ["package_id", "bucket"], "left").withColumn(
        "session_no", (F.col("local_no") + F.col("offset")).cast("int")
    )


def _ordered_parts(
    events: DataFrame, hot: DataFrame | None, bucket: str, *values: str
) -> list[tuple[DataFrame, str | None]]:
    """Distinct scans with their predecessor: those of ordinary parcels, and
    those of ``hot`` ones with the bucket they are ordered in.

    Ordinary parcels are shuffled once, by package_id; dropping copies and the
    windows after it all keep that partitioning.
    """
    columns = ("package_id", "event_id", "event_time", "received_at", *values)
    events = events.select(*columns)
    normal = events if hot is None else events.join(hot, "package_id", "left_anti")
    parts = [(with_predecessor(distinct_parcel_scans(normal.repartition("package_id"), *values)), None)]
    if hot is not None:
        heavy = events.join(hot, "package_id", "left_semi")
        parts.append((with_predecessor(distinct_parcel_scans(heavy, *values), bucket), bucket))
    return parts


def consecutive_scans(
    events: DataFrame, *values: str, hot: DataFrame | None = None, bucket: str = ORDER_BUCKET
) -> DataFrame:
    """Every distinct scan that has a predecessor, with it as ``prev``."""
    columns = ["package_id", "event_time", *values, "prev"]
    parts = [part.where(F.col("prev").isNotNull()).select(*columns) for part, _ in _ordered_parts(events, hot, bucket, *values)]
    return reduce(DataFrame.unionByName, parts)


def event_sessions(
    events: DataFrame, gap_hours: float = 48, hot: DataFrame | None = None, bucket: str = ORDER_BUCKET
) -> DataFrame:
    """Split each parcel's distinct scans into sessions separated by more than
    ``gap_hours`` (a gap of exactly ``gap_hours`` continues the session).

    ``hot`` lists parcel ids ordered per time bucket (see :func:`hot_parcels`);
    the result is the same either way.
    """
    numbered = [
        _session_numbers(part, gap_hours, unit).select("package_id", "session_no", "event_time")
        for part, unit in _ordered_parts(events, hot, bucket)
    ]
    return reduce(
        DataFrame.unionByName,
        (
            part.groupBy("package_id", "session_no").agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count(F.lit(1)).alias("scans"),
            )
            for part in numbered
        ),
    )


def late_arrival_report(events: DataFrame, late_after_hours: float = 1) -> DataFrame:
    """Per UTC scan date: distinct scans, scans that arrived late and the worst delay."""
    scans = events.groupBy("event_id").agg(
        F.min("event_time").alias("event_time"), F.min("received_at").alias("arrived_at")
    )
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return (
        scans.withColumn("delay", delay)
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("scans"),
            F.count_if(F.col("delay") > F.lit(int(late_after_hours * MICROS_PER_HOUR))).alias("late_scans"),
            (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, whether the copies are identical,
    and the first and last delivery times.

    Rows are compared by hashes, so long notes are never shuffled; a massively
    redelivered scan costs one row per task.
    """
    rows = events.select("event_id", "received_at", *row_hashes(events.columns))
    ends = [f(c).alias(f"{name}_{c}") for c in ("hash_a", "hash_b") for name, f in (("min", F.min), ("max", F.max))]
    return (
        rows.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            *ends,
        )
        .where(F.col("copies") >= 2)
        .select(
            "event_id",
            "copies",
            F.expr("min_hash_a = max_hash_a and min_hash_b = max_hash_b").alias("identical"),
            "first_received_at",
            "last_received_at",
        )
    )


def status_mismatches(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """(package_id, recorded_status, scan_status) where the shipment table's
    status differs from the latest scan's status (null recorded counts).

    Both sides are reduced to one row per parcel before the join, so the
    shuffle on package_id happens once per side.
    """
    recorded = shipments.groupBy("package_id").agg(
        F.collect_set("status").alias("statuses"), F.max(F.col("status").isNull()).alias("has_null")
    )
    latest = latest_scans(events).select("package_id", F.col("status").alias("scan_status"))
    per_parcel = recorded.join(latest, "package_id", "inner")
    values = F.when(
        F.col("has_null"), F.concat(F.col("statuses"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("statuses"))
    return (
        per_parcel.select("package_id", F.explode(values).alias("recorded_status"), "scan_status")
        .where(~F.col("recorded_status").eqNullSafe(F.col("scan_status")))
    )


def events_without_shipment(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Scanned parcels with no shipment row: distinct scans and first scan.

    Scans are reduced to one row per parcel first (copies collapse map-side),
    so the anti join compares one row per parcel on each side.
    """
    per_parcel = (
        events.groupBy("package_id", "event_id")
        .agg(F.min("event_time").alias("event_time"))
        .groupBy("package_id")
        .agg(F.count(F.lit(1)).alias("scans"), F.min("event_time").alias("first_event_at"))
    )
    return per_parcel.join(shipments.select("package_id").distinct(), "package_id", "left_anti")


def status_transitions(events: DataFrame, hot: DataFrame | None = None, bucket: str = ORDER_BUCKET) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive distinct scans,
    and the number of parcels with each transition (``hot`` as in
    :func:`event_sessions`)."""
    pairs = consecutive_scans(events, "status", hot=hot, bucket=bucket).select(
        "package_id", F.col("prev.status").alias("from_status"), F.col("status").alias("to_status")
    )
    per_parcel = pairs.groupBy("from_status", "to_status", "package_id").agg(F.count(F.lit(1)).alias("n"))
    return per_parcel.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("parcels")
    )


def leg_transit_profile(events: DataFrame, hot: DataFrame | None = None, bucket: str = ORDER_BUCKET) -> DataFrame:
    """Hours between consecutive scans per pair of cities, and how many of these
    legs end in a delayed scan (``hot`` as in :func:`event_sessions`).

    A leg needs a city at both ends.  The median is exact without gathering a
    busy pair's legs in one place: counts per hour tell which hour holds it,
    and only the legs of that hour are ranked.
    """
    pair = ["from_city", "to_city"]
    micros = F.unix_micros("event_time") - F.unix_micros("prev.event_time")
    legs = (
        consecutive_scans(events, "status", "city", hot=hot, bucket=bucket)
        .select(F.col("prev.city").alias("from_city"), F.col("city").alias("to_city"), "status", micros.alias("micros"))
        .where(F.col("from_city").isNotNull() & F.col("to_city").isNotNull())
        .withColumn("hour", F.floor(F.col("micros") / F.lit(MICROS_PER_HOUR)))
    )
    hours = legs.groupBy(*pair, "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == F.lit(DELAYED)).alias("delayed"),
        F.sum("micros").alias("micros"),
    )
    totals = hours.groupBy(*pair).agg(
        F.sum("n").alias("legs"), F.sum("delayed").alias("delayed_legs"), F.sum("micros").alias("micros")
    )
    # Ranks of the two middle legs, counted from 1; they are the same if legs are odd in number.
    low, high = F.floor((F.col("legs") + 1) / 2), F.floor(F.col("legs") / 2) + 1

    def holds(rank):
        return (F.col("before") < rank) & (rank <= F.col("before") + F.col("n"))

    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    middle = (
        hours.select(*pair, "hour", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        .join(totals.select(*pair, "legs"), pair)
        .where(holds(low) | holds(high))
        .select(*pair, "hour", "legs", F.col("before").alias("hours_before"))
    )
    within = Window.partitionBy(*pair, "hour").orderBy("micros").rowsBetween(Window.unboundedPreceding, -1)
    medians = (
        legs.groupBy(*pair, "hour", "micros")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(middle, [*pair, "hour"])
        .withColumn("before", F.col("hours_before") + F.coalesce(F.sum("n").over(within), F.lit(0)))
        .groupBy(*pair)
        .agg(((F.max(F.when(holds(low), F.col("micros"))) + F.max(F.when(holds(high), F.col("micros")))) / 2).alias("median"))
    )
    per_hour = F.lit(float(MICROS_PER_HOUR))
    return totals.join(medians, pair).select(
        *pair,
        "legs",
        "delayed_legs",
        (F.col("micros") / per_hour).alias("total_hours"),
        (F.col("micros") / F.col("legs") / per_hour).alias("avg_hours"),
        (F.col("median") / per_hour).alias("median_hours"),
    )


def transit_target_breaches(events: DataFrame, shipments: DataFrame, targets: DataFrame) -> DataFrame:
    """Delivered parcels whose transit took longer than their region's target in
    force at the first scan, with the overrun in hours.

    Both large tables are reduced to one row per parcel before they meet.
    """
    following = F.lead("effective_at").over(Window.partitionBy("region").orderBy("effective_at"))
    periods = bounded_broadcast(
        targets.select("region", "effective_at", "target_hours").distinct().withColumn("until", following)
    )
    regions = (
        shipments.where(F.col("region").isNotNull()).groupBy("package_id").agg(F.collect_set("region").alias("regions"))
    )
    parcels = transit_times(events).join(regions, "package_id").select(
        "package_id", F.explode("regions").alias("region"), "first_scan_at", "transit_hours"
    )
    in_force = (F.col("effective_at") <= F.col("first_scan_at")) & (
        F.col("until").isNull() | (F.col("first_scan_at") < F.col("until"))
    )
    return (
        parcels.join(periods, "region")
        .where(in_force & (F.col("transit_hours") > F.col("target_hours")))
        .select(
            "package_id",
            "region",
            "first_scan_at",
            "transit_hours",
            "target_hours",
            (F.col("transit_hours") - F.col("target_hours")).alias("overrun_hours"),
        )
    )


def daily_deliveries(events: DataFrame) -> DataFrame:
    """Parcels per (delivery_date, city) on the day of their first delivery scan."""
    firsts = (
        events.where(F.col("status") == F.lit(DELIVERED))
        .groupBy("package_id")
        .agg(F.min(F.struct("event_time", "event_id", "received_at", "city")).alias("d"))
    )
    return firsts.groupBy(
        F.to_date(F.col("d.event_time")).alias("delivery_date"), F.col("d.city").alias("city")
    ).agg(F.count(F.lit(1)).alias("deliveries"))


def rolling_delays_by_city(events: DataFrame, days: int = 7) -> DataFrame:
    """Delayed scans per city and day, with the trailing ``days``-day sum.

    Each scan counts once, with the values of the first copy that names a
    city; the filters run in the Parquet scan.  Scans are counted per (city,
    day) first; the window then runs over those
    daily counts, a few hundred rows per city.
    """
    delayed = events.where((F.col("status") == F.lit(DELAYED)) & F.col("city").isNotNull())
    daily = (
        distinct_scans(delayed)
        .groupBy("city", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("delayed_day"))
    )
    w = Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("delayed_7d", F.sum("delayed_day").over(w))


def weekly_delay_share_by_origin(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Share of parcels per (week of first scan, origin) with a delayed scan."""
    per_parcel = events.groupBy("package_id").agg(
        F.min("event_time").alias("first_event_at"),
        F.max(F.col("status") == F.lit(DELAYED)).alias("was_delayed"),
    )
    origins = (
        shipments.where(F.col("origin_city").isNotNull())
        .groupBy("package_id")
        .agg(F.collect_set("origin_city").alias("origins"))
    )
    return (
        per_parcel.join(origins, "package_id", "inner")
        .select("first_event_at", "was_delayed", F.explode("origins").alias("origin_city"))
        .groupBy(week_start("first_event_at").alias("week_start"), "origin_city")
        .agg(F.count(F.lit(1)).alias("parcels"), F.count_if("was_delayed").alias("delayed_parcels"))
        .withColumn("delay_share", F.col("delayed_parcels") / F.col("parcels"))
    )


def approx_distinct_parcels_by_city(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct parcels per city, with exact scans.

    The sketch merges across tasks, so each task ships one small register
    array per city instead of every parcel id.
    """
    return events.groupBy("city").agg(
        F.approx_count_distinct("package_id", rsd).cast("double").alias("parcels_est"),
        F.count(F.lit(1)).alias("scans"),
    )


def lane_weekly_delay_trend(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Weekly delay share per lane and its change from the lane's previous
    week with parcels.

    A parcel counts in the ISO week (Monday, UTC) of its first scan, once per
    distinct lane of its shipment rows (both cities set); it is delayed when
    any scan's status is exactly 'Delayed'.  The window runs over the weekly
    counts, a few dozen rows per lane.
    """
    per_parcel = events.groupBy("package_id").agg(
        F.min("event_time").alias("first_event_at"),
        F.max(F.col("status") == F.lit(DELAYED)).alias("was_delayed"),
    )
    weekly = (
        per_parcel.join(parcel_lanes(shipments), "package_id", "inner")
        .select("first_event_at", "was_delayed", F.explode("lanes").alias("lane"))
        .groupBy(
            F.col("lane.origin_city").alias("origin_city"),
            F.col("lane.destination_city").alias("destination_city"),
            week_start("first_event_at").alias("week_start"),
        )
        .agg(F.count(F.lit(1)).alias("parcels"), F.count_if("was_delayed").alias("delayed_parcels"))
        .withColumn("delay_share", F.col("delayed_parcels") / F.col("parcels"))
    )
    lane = Window.partitionBy("origin_city", "destination_city").orderBy("week_start")
    return weekly.withColumn("previous_share", F.lag("delay_share").over(lane)).withColumn(
        "change", F.col("delay_share") - F.col("previous_share")
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """Per delivered parcel, its first delivery scan: (package_id,
    delivered_at, delivery_city, event_id)."""
    return (
        events.where(F.col("status") == F.lit(DELIVERED))
        .groupBy("package_id")
        .agg(F.min(F.struct("event_time", "event_id", "received_at", "city")).alias("d"))
        .select(
            "package_id",
            F.col("d.event_time").alias("delivered_at"),
            F.col("d.city").alias("delivery_city"),
            F.col("d.event_id").alias("event_id"),
        )
    )


def delivery_city_mismatch(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Delivered parcels whose first delivery scan happened somewhere other
    than a destination the shipment table records for them.

    One row per (package_id, destination_city) with a non-null destination
    that differs from the delivery scan's city (a delivery scan without a
    city always differs).  Both sides are reduced per parcel before the join.
    """
    destinations = (
        shipments.where(F.col("destination_city").isNotNull())
        .groupBy("package_id")
        .agg(F.collect_set("destination_city").alias("destinations"))
    )
    return (
        first_deliveries(events)
        .join(destinations, "package_id", "inner")
        .select(
            "package_id",
            F.explode("destinations").alias("destination_city"),
            "delivery_city",
            "delivered_at",
        )
        .where(~F.col("delivery_city").eqNullSafe(F.col("destination_city")))
    )


def scanner_daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC scan date and scanner: distinct scans and distinct parcels.

    Each scan counts once, with the scanner of its first delivered copy;
    scans without a scanner id form their own group.
    """
    return (
        distinct_scans_with_scanner(events)
        .groupBy(F.to_date("event_time").alias("event_date"), "scanner_id")
        .agg(F.count(F.lit(1)).alias("scans"), F.count_distinct("package_id").alias("parcels"))
    )


def distinct_scans_with_scanner(events: DataFrame) -> DataFrame:
    """One row per event_id with the package, time and scanner of its first
    delivered copy."""
    return events.groupBy("event_id").agg(
        F.min(F.struct("received_at", "package_id", "event_time", "scanner_id")).alias("s")
    ).select(
        "event_id",
        F.col("s.package_id").alias("package_id"),
        F.col("s.event_time").alias("event_time"),
        F.col("s.scanner_id").alias("scanner_id"),
    )


PARCEL_CURRENT_STATUS_SQL = """
SELECT package_id, s.status AS status, s.city AS city, s.t AS event_time, s.id AS event_id
FROM (SELECT package_id, max({'t': event_time, 'id': event_id, 'r': -epoch_us(received_at), 'status': status, 'city': city}) AS s
      FROM parcel_events GROUP BY package_id)
"""

PARCEL_TRANSIT_TIMES_SQL = """
SELECT package_id, first_scan_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(first_scan_at)) / 3600000000.0 AS transit_hours
FROM (SELECT package_id, min(event_time) AS first_scan_at,
             min(event_time) FILTER (WHERE status = 'Delivered') AS delivered_at
      FROM parcel_events GROUP BY package_id)
WHERE delivered_at IS NOT NULL
"""

TRANSIT_TIME_BY_LANE_SQL = f"""
WITH t AS ({PARCEL_TRANSIT_TIMES_SQL}),
lanes AS (SELECT DISTINCT package_id, origin_city, destination_city FROM shipment_history
          WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL)
SELECT origin_city, destination_city, count(*) AS parcels,
       avg(transit_hours) AS avg_transit_hours, max(transit_hours) AS max_transit_hours
FROM t JOIN lanes USING (package_id) GROUP BY 1, 2
"""

STUCK_PARCELS_SQL = """
WITH newest AS (SELECT max(event_time) AS as_of FROM parcel_events),
p AS (
  SELECT package_id, bool_or(status = 'Delivered') AS delivered,
         max({'t': event_time, 'id': event_id, 'r': -epoch_us(received_at), 'status': status, 'city': city}) AS s
  FROM parcel_events GROUP BY package_id
)
SELECT package_id, s.status AS last_status, s.city AS last_city, s.t AS last_event_at,
       (epoch_us(as_of) - epoch_us(s.t)) / 3600000000.0 AS idle_hours
FROM p, newest
WHERE NOT delivered AND epoch_us(s.t) < epoch_us(as_of) - 7 * 86400000000
"""

EVENT_SESSIONS_SQL = """
WITH scans AS (SELECT package_id, event_id, min(event_time) AS event_time FROM parcel_events GROUP BY 1, 2),
marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 48 * 3600000000 THEN 1 ELSE 0 END AS starts
  FROM scans WINDOW w AS (PARTITION BY package_id ORDER BY event_time, event_id)
),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY package_id ORDER BY event_time, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_no
  FROM marked
)
SELECT package_id, session_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS scans
FROM numbered GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH scans AS (SELECT event_id, min(event_time) AS event_time, min(received_at) AS arrived_at
               FROM parcel_events GROUP BY event_id)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS scans,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 3600000000) AS late_scans,
       max(epoch_us(arrived_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM scans GROUP BY 1
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH v AS (
  SELECT event_id, package_id, status, city, event_time, received_at, scanner_id, note, count(*) AS n
  FROM parcel_events GROUP BY ALL
)
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM v GROUP BY event_id HAVING sum(n) >= 2
"""

EVENT_STATUS_MISMATCH_SQL = f"""
WITH latest AS ({PARCEL_CURRENT_STATUS_SQL}),
recorded AS (SELECT DISTINCT package_id, status AS recorded_status FROM shipment_history)
SELECT r.package_id, r.recorded_status, l.status AS scan_status
FROM recorded r JOIN latest l USING (package_id)
WHERE r.recorded_status IS DISTINCT FROM l.status
"""

EVENTS_WITHOUT_SHIPMENT_SQL = """
SELECT package_id, count(DISTINCT event_id) AS scans, min(event_time) AS first_event_at
FROM parcel_events WHERE package_id NOT IN (SELECT package_id FROM shipment_history)
GROUP BY package_id
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH scans AS (
  SELECT package_id, event_id, min({'r': received_at, 't': event_time, 's': status}) AS v
  FROM parcel_events GROUP BY 1, 2
),
pairs AS (
  SELECT package_id, lag(v.s) OVER w AS from_status, v.s AS to_status, lag(event_id) OVER w AS prev_id
  FROM scans WINDOW w AS (PARTITION BY package_id ORDER BY v.t, event_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT package_id) AS parcels
FROM pairs WHERE prev_id IS NOT NULL GROUP BY 1, 2
"""

LEG_TRANSIT_PROFILE_SQL = """
WITH scans AS (
  SELECT package_id, event_id, min({'r': received_at, 't': event_time, 's': status, 'c': city}) AS v
  FROM parcel_events GROUP BY 1, 2
),
legs AS (
  SELECT lag(v.c) OVER w AS from_city, v.c AS to_city, v.s AS status,
         (epoch_us(v.t) - epoch_us(lag(v.t) OVER w)) / 3600000000.0 AS hours
  FROM scans WINDOW w AS (PARTITION BY package_id ORDER BY v.t, event_id)
)
SELECT from_city, to_city, count(*) AS legs, count(*) FILTER (WHERE status = 'Delayed') AS delayed_legs,
       sum(hours) AS total_hours, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM legs WHERE from_city IS NOT NULL AND to_city IS NOT NULL GROUP BY 1, 2
"""

TRANSIT_TARGET_BREACHES_SQL = f"""
WITH t AS ({PARCEL_TRANSIT_TIMES_SQL}),
r AS (SELECT DISTINCT package_id, region FROM shipment_history WHERE region IS NOT NULL),
in_force AS (
  SELECT t.package_id, r.region, t.first_scan_at, t.transit_hours, arg_max(s.target_hours, s.effective_at) AS target_hours
  FROM t JOIN r ON t.package_id = r.package_id
         JOIN sla_targets s ON s.region = r.region AND s.effective_at <= t.first_scan_at
  GROUP BY ALL
)
SELECT *, transit_hours - target_hours AS overrun_hours FROM in_force WHERE transit_hours > target_hours
"""

DAILY_DELIVERY_VOLUME_SQL = """
WITH d AS (
  SELECT package_id, min({'t': event_time, 'id': event_id, 'r': received_at, 'city': city}) AS v
  FROM parcel_events WHERE status = 'Delivered' GROUP BY package_id
)
SELECT CAST(v.t AT TIME ZONE 'UTC' AS DATE) AS delivery_date, v.city AS city, count(*) AS deliveries
FROM d GROUP BY 1, 2
"""

ROLLING_7DAY_DELAYS_BY_CITY_SQL = """
WITH scans AS (
  SELECT event_id, arg_min({'city': city, 't': event_time}, received_at) AS v
  FROM parcel_events WHERE status = 'Delayed' AND city IS NOT NULL GROUP BY event_id
),
daily AS (
  SELECT v.city AS city, CAST(v.t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS delayed_day FROM scans GROUP BY 1, 2
)
SELECT city, day, delayed_day,
       CAST(sum(delayed_day) OVER (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS delayed_7d
FROM daily
"""

WEEKLY_DELAY_SHARE_BY_ORIGIN_SQL = """
WITH p AS (
  SELECT package_id, min(event_time) AS first_event_at, bool_or(status = 'Delayed') AS was_delayed
  FROM parcel_events GROUP BY package_id
),
o AS (SELECT DISTINCT package_id, origin_city FROM shipment_history WHERE origin_city IS NOT NULL)
SELECT CAST(date_trunc('week', first_event_at AT TIME ZONE 'UTC') AS DATE) AS week_start, origin_city,
       count(*) AS parcels, count(*) FILTER (WHERE was_delayed) AS delayed_parcels,
       (count(*) FILTER (WHERE was_delayed))::DOUBLE / count(*) AS delay_share
FROM p JOIN o USING (package_id) GROUP BY 1, 2
"""

DELIVERY_CITY_MISMATCH_SQL = """
WITH d AS (
  SELECT package_id, min({'t': event_time, 'id': event_id, 'r': received_at, 'city': city}) AS v
  FROM parcel_events WHERE status = 'Delivered' GROUP BY package_id
),
dest AS (SELECT DISTINCT package_id, destination_city FROM shipment_history WHERE destination_city IS NOT NULL)
SELECT d.package_id, dest.destination_city, d.v.city AS delivery_city, d.v.t AS delivered_at
FROM d JOIN dest USING (package_id)
WHERE d.v.city IS DISTINCT FROM dest.destination_city
"""

SCANNER_DAILY_ACTIVITY_SQL = """
WITH s AS (
  SELECT event_id, arg_min({'p': package_id, 't': event_time, 'scanner': scanner_id}, received_at) AS v
  FROM parcel_events GROUP BY event_id
)
SELECT CAST(v.t AT TIME ZONE 'UTC' AS DATE) AS event_date, v.scanner AS scanner_id,
       count(*) AS scans, count(DISTINCT v.p) AS parcels
FROM s GROUP BY 1, 2
"""

LANE_WEEKLY_DELAY_TREND_SQL = """
WITH p AS (
  SELECT package_id, min(event_time) AS first_event_at, bool_or(status = 'Delayed') AS was_delayed
  FROM parcel_events GROUP BY package_id
),
l AS (SELECT DISTINCT package_id, origin_city, destination_city FROM shipment_history
      WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL),
w AS (
  SELECT origin_city, destination_city, CAST(date_trunc('week', first_event_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         count(*) AS parcels, count(*) FILTER (WHERE was_delayed) AS delayed_parcels,
         (count(*) FILTER (WHERE was_delayed))::DOUBLE / count(*) AS delay_share
  FROM p JOIN l USING (package_id) GROUP BY 1, 2, 3
)
SELECT *, lag(delay_share) OVER (PARTITION BY origin_city, destination_city ORDER BY week_start) AS previous_share,
       delay_share - lag(delay_share) OVER (PARTITION BY origin_city, destination_city ORDER BY week_start) AS change
FROM w
"""

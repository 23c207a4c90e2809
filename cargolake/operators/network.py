"""The city network as parcels travel it: fastest routes, hubs, common chains.

Scans are reduced to figures per pair of cities before anything else, so the
iterations run on a table whose size depends on the number of cities only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.functions.columns import MICROS_PER_HOUR
from cargolake.operators.cleaning import known_names
from cargolake.operators.events import ORDER_BUCKET, consecutive_scans, distinct_scans
from cargolake.operators.joins import bounded_broadcast

# Steps of the importance iteration that are computed by one job.
STEPS_PER_PASS = 5


def city_legs(events: DataFrame, cities: DataFrame, hot: DataFrame | None = None, bucket: str = ORDER_BUCKET) -> DataFrame:
    """Legs between two different known cities: (from_city, to_city, legs, micros).

    A leg joins two consecutive scans of a parcel; spelling variants of a city
    are one city (``hot`` as in :func:`cargolake.operators.events.event_sessions`).
    """
    took = F.unix_micros("event_time") - F.unix_micros("prev.event_time")
    written = (
        consecutive_scans(events, "city", hot=hot, bucket=bucket)
        .select(F.col("prev.city").alias("from_city"), F.col("city").alias("to_city"), took.alias("micros"))
        .groupBy("from_city", "to_city")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("micros").alias("micros"))
        .checkpoint()
    )
    return (
        known_names(written, ["from_city", "to_city"], cities)
        .where("from_city <> to_city")
        .groupBy("from_city", "to_city")
        .agg(F.sum("legs").alias("legs"), F.sum("micros").alias("micros"))
    )


def shipment_lanes(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct pairs of different known cities that parcels are sent between."""
    pair = ["origin_city", "destination_city"]
    return known_names(shipments.select(*pair).distinct(), pair, cities).where("origin_city <> destination_city").distinct()


def fastest_routes(legs: DataFrame) -> DataFrame:
    """The least total of mean leg hours between all pairs of cities that legs
    connect, with a route that takes it: (origin_city, destination_city, hours, route).

    Each pass prolongs the routes that the last one improved by one leg and
    keeps what is faster than before, until nothing is.
    """
    pair = ["origin_city", "destination_city"]
    hours = F.col("micros") / F.col("legs") / F.lit(float(MICROS_PER_HOUR))
    direct = bounded_broadcast(legs.select("from_city", "to_city", hours.alias("leg_hours")).checkpoint())
    best = direct.select(
        F.col("from_city").alias("origin_city"),
        F.col("to_city").alias("destination_city"),
        F.struct(F.col("leg_hours").alias("hours"), F.array("from_city", "to_city").alias("route")).alias("way"),
    )
    improved = best
    while not improved.isEmpty():
        longer = (
            improved.join(direct, (F.col("destination_city") == F.col("from_city")) & (F.col("origin_city") != F.col("to_city")))
            .select(
                "origin_city",
                F.col("to_city").alias("destination_city"),
                F.struct(
                    (F.col("way.hours") + F.col("leg_hours")).alias("hours"),
                    F.concat("way.route", F.array("to_city")).alias("route"),
                ).alias("new_way"),
            )
            .groupBy(*pair)
            .agg(F.min("new_way").alias("new_way"))
        )
        faster = F.col("new_way.hours") < F.coalesce(F.col("way.hours"), F.lit(float("inf")))
        judged = (
            best.join(longer, pair, "full_outer")
            .select(*pair, F.when(faster, F.col("new_way")).otherwise(F.col("way")).alias("way"), F.coalesce(faster, F.lit(False)).alias("faster"))
            .checkpoint()
        )
        best, improved = judged.drop("faster"), judged.where("faster").drop("faster")
    return best.select(*pair, "way.hours", "way.route")


def fastest_route_by_lane(legs: DataFrame, lanes: DataFrame) -> DataFrame:
    """The fastest way for each lane that can be travelled, beside the mean of its direct legs."""
    pair = ["origin_city", "destination_city"]
    legs = legs.checkpoint()
    direct = legs.select(
        F.col("from_city").alias("origin_city"),
        F.col("to_city").alias("destination_city"),
        (F.col("micros") / F.col("legs") / F.lit(float(MICROS_PER_HOUR))).alias("direct_hours"),
    )
    return lanes.join(fastest_routes(legs), pair).join(direct, pair, "left").select(*pair, "route", "hours", "direct_hours")


def hub_importance(legs: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """How much of the parcel flow reaches each city, also through other cities.

    A parcel moves on along the legs of its city with probability ``damping``
    and turns up in any city otherwise, as it does where no legs lead on.  Both
    kinds of jump reach all cities alike, so they only scale the result: it is
    enough to start one parcel in each city, follow the legs, and divide by the
    sum at the end.

    What a step leaves wrong is at most ``damping / (1 - damping)`` times what it
    changed; the iteration ends when that is below ``tolerance`` of the smallest
    value.  Between passes the visits are scaled to the total they will have in
    the end, which is known, so only their distribution has to settle.
    """
    legs = legs.select("from_city", "to_city", "legs").checkpoint()
    leaving = legs.groupBy(F.col("from_city").alias("city")).agg(F.sum("legs").alias("legs_out"))
    arriving = legs.groupBy(F.col("to_city").alias("city")).agg(F.sum("legs").alias("legs_in"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("legs_in", "legs_out")]
    cities = leaving.join(arriving, "city", "full_outer").select("city", *counts).checkpoint()
    share = F.lit(damping) * F.col("legs") / F.col("legs_out")
    moves = legs.join(leaving, F.col("from_city") == F.col("city")).select("from_city", "to_city", share.alias("share"))
    moves = bounded_broadcast(moves.checkpoint())

    one_each = cities.select("city", F.lit(1.0).alias("visits"))

    def follow_legs(visits: DataFrame) -> DataFrame:
        moved = visits.join(moves, F.col("city") == F.col("from_city"))
        arrivals = moved.select(F.col("to_city").alias("city"), (F.col("visits") * F.col("share")).alias("visits"))
        return one_each.union(arrivals).groupBy("city").agg(F.sum("visits").alias("visits"))

    n, visits, wrong = one_each.count(), one_each, float("inf")
    while n and wrong > tolerance:
        for _ in range(STEPS_PER_PASS - 1):
            visits = follow_legs(visits)
        before = visits.checkpoint()
        after = follow_legs(before).checkpoint()
        change = F.col("visits") - F.col("earlier")
        changed, gained, total = (
            after.join(before.withColumnRenamed("visits", "earlier"), "city")
            .agg(F.sum(F.abs(change)), F.sum(change), F.sum("visits"))
            .first()
        )
        wrong = changed * damping / (1 - damping)
        scale = n / (n - gained)
        visits = after.withColumn("visits", 1 + (F.col("visits") - 1) * F.lit(scale))
    importance = F.col("visits") / F.lit(total if n else 1.0)
    return cities.join(after if n else visits, "city").select("city", importance.alias("importance"), "legs_in", "legs_out")


def city_stops(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Scans in known cities, dealt out by parcel: (package_id, city, at)."""
    names = known_names(events.select("city", F.col("city").alias("known")).distinct(), ["known"], cities)
    names = bounded_broadcast(names.where(F.col("known").isNotNull()).checkpoint())
    at = F.struct("event_time", "event_id").alias("at")
    stops = distinct_scans(events).join(names, "city").select("package_id", F.col("known").alias("city"), at)
    # With a given number, adaptive execution keeps the partitions as they are, and joins can build on them.
    return stops.repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), "package_id")


def _one_city_longer(follows: DataFrame, stops: DataFrame, known_routes: DataFrame) -> DataFrame:
    """Where parcels first complete the routes that prolong a known one by a city
    and end in another known one: (package_id, route, done)."""
    tail = F.concat(F.slice("route", 2, F.size("route")), F.array("city"))
    return (
        follows.join(known_routes, "route", "left_semi")
        .join(stops, "package_id")
        .where((F.col("at") > F.col("done")) & (F.col("city") != F.element_at("route", -1)))
        .join(known_routes.withColumnRenamed("route", "shorter"), tail == F.col("shorter"), "left_semi")
        .groupBy("package_id", F.concat("route", F.array("city")).alias("route"))
        .agg(F.min("at").alias("done"))
    )


def frequent_routes(events: DataFrame, cities: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Chains of cities that many parcels pass in this order, other stops
    between them or not: (route, parcels, share).

    Routes grow by one city at a time.  For each parcel that follows a route
    only the earliest place where it is complete counts, since whatever comes
    later comes after that one too.  A longer route is tried only if leaving out
    its first city gives a frequent one.  Every step moves rows, never a
    parcel's whole list of scans.

    Scans are dealt out by parcel once and stay where they are: each step joins
    and groups within a parcel, so only the counts per route move again.
    """
    total = events.select("package_id").distinct().count()
    needed = max(2, _least_count(min_share, total))
    stops = city_stops(events, cities).persist()

    def frequent(follows: DataFrame) -> DataFrame:
        counts = follows.groupBy("route").agg(F.count(F.lit(1)).alias("parcels"))
        return counts.where(F.col("parcels") >= needed).checkpoint()

    follows = stops.groupBy("package_id", F.array("city").alias("route")).agg(F.min("at").alias("done")).persist()
    try:
        known = frequent(follows)
        found = known.limit(0)
        while not known.isEmpty():
            known_routes = bounded_broadcast(known.select("route"))
            longer = _one_city_longer(follows, stops, known_routes).persist()
            known = frequent(longer)
            follows.unpersist()
            follows = longer
            found = found.union(known)
    finally:
        follows.unpersist()
        stops.unpersist()
    return found.withColumn("share", F.col("parcels") / F.lit(float(max(total, 1))))


def _least_count(share: float, total: int) -> int:
    """The smallest whole number whose part of ``total`` is at least ``share``."""
    count = int(share * total)
    while total and count / total < share:
        count += 1
    while count and (count - 1) / total >= share:
        count -= 1
    return count

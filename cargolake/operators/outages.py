"""Times when a city's scanners fell silent although scans were to be expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.operators.cleaning import known_names
from cargolake.operators.events import distinct_scans

HOUR = 3600
WEEK_HOURS = 7 * 24


def hourly_scans(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Scans per known city and hour: (city, hour, scans), hours since the epoch."""
    hour = F.floor(F.unix_seconds("event_time") / F.lit(HOUR)).alias("hour")
    written = distinct_scans(events).groupBy("city", hour).agg(F.count(F.lit(1)).alias("scans")).checkpoint()
    named = known_names(written, ["city"], cities).where(F.col("city").isNotNull())
    return named.groupBy("city", "hour").agg(F.sum("scans").alias("scans"))


def silences(hourly: DataFrame, min_expected: float = 10, weeks: int = 4) -> DataFrame:
    """Unbroken runs of hours without a scan in which at least ``min_expected``
    scans were to be expected: the mean of the same hours ``weeks`` weeks back.

    No grid of hours is built.  Each hour with scans announces its share to the
    same hour of the following weeks.  Put in order together, the hours with
    scans cut a city's time into silences, and the announcements that fall
    between two of them add up to what that silence was expected to bring.
    """
    hourly = hourly.checkpoint()
    last = hourly.agg(F.max("hour").alias("last")).first()["last"]
    heard = hourly.select("city", "hour", F.lit(True).alias("heard"), F.lit(0).cast("long").alias("announced"))
    later = F.explode(F.array(*(F.col("hour") + F.lit(WEEK_HOURS * k) for k in range(1, weeks + 1)))).alias("hour")
    announced = hourly.select("city", later, F.lit(False).alias("heard"), F.col("scans").alias("announced"))
    hours = (
        heard.union(announced.where(F.col("hour") <= F.lit(last)))
        .groupBy("city", "hour")
        .agg(F.max("heard").alias("heard"), F.sum("announced").alias("announced"))
    )
    until_now = Window.partitionBy("city").orderBy("hour")
    since = F.last(F.when(F.col("heard"), F.col("hour")), ignorenulls=True).over(until_now)
    runs = hours.withColumn("since", since).groupBy("city", "since").agg(
        F.sum(F.when(~F.col("heard"), F.col("announced"))).alias("announced")
    )
    following = F.lead("since", 1).over(Window.partitionBy("city").orderBy("since"))
    start, end = F.col("since") + 1, F.coalesce("following", F.lit(last) + 1)
    expected = F.col("announced") / F.lit(float(weeks))
    return (
        runs.withColumn("following", following)
        .where(expected >= F.lit(min_expected))
        .select(
            "city",
            F.timestamp_seconds(start * HOUR).alias("silent_from"),
            F.timestamp_seconds(end * HOUR).alias("silent_until"),
            (end - start).alias("silent_hours"),
            expected.alias("expected_scans"),
        )
    )


SCAN_OUTAGES_BY_CITY_SQL = """
WITH known AS (SELECT city, lower(trim(nfc_normalize(city))) AS norm FROM (SELECT DISTINCT city FROM cities)),
single AS (SELECT norm, min(city) AS city FROM known GROUP BY norm HAVING count(*) = 1),
scans AS (SELECT arg_min({'city': city, 't': event_time}, received_at) AS v FROM parcel_events GROUP BY event_id),
counts AS (
  SELECT coalesce(k.city, s.city) AS city, CAST(floor(epoch(v.t) / 3600) AS BIGINT) AS hour, count(*) AS n
  FROM scans LEFT JOIN known k ON k.city = v.city LEFT JOIN single s ON s.norm = lower(trim(nfc_normalize(v.city)))
  WHERE coalesce(k.city, s.city) IS NOT NULL GROUP BY 1, 2
),
grid AS (
  SELECT city, unnest(generate_series(first, (SELECT max(hour) FROM counts))) AS hour
  FROM (SELECT city, min(hour) AS first FROM counts GROUP BY city)
),
filled AS (
  SELECT g.city, g.hour, c.n IS NULL AS silent,
         (coalesce(w1.n, 0) + coalesce(w2.n, 0) + coalesce(w3.n, 0) + coalesce(w4.n, 0)) / 4.0 AS expected
  FROM grid g LEFT JOIN counts c ON c.city = g.city AND c.hour = g.hour
  LEFT JOIN counts w1 ON w1.city = g.city AND w1.hour = g.hour - 168
  LEFT JOIN counts w2 ON w2.city = g.city AND w2.hour = g.hour - 336
  LEFT JOIN counts w3 ON w3.city = g.city AND w3.hour = g.hour - 504
  LEFT JOIN counts w4 ON w4.city = g.city AND w4.hour = g.hour - 672
),
runs AS (SELECT *, hour - row_number() OVER (PARTITION BY city ORDER BY hour) AS run FROM filled WHERE silent)
SELECT city, make_timestamptz(min(hour) * 3600000000) AS silent_from,
       make_timestamptz((max(hour) + 1) * 3600000000) AS silent_until,
       count(*) AS silent_hours, CAST(sum(expected) AS DOUBLE) AS expected_scans
FROM runs GROUP BY city, run HAVING sum(expected) >= 10
"""

"""Weekly invoice forecasts per region, chosen and judged by a rolling backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.columns import week_start
from cargolake.operators.joins import bounded_broadcast

# Ways to forecast the parcel volume: how many weeks they look back on, and
# whether these are averaged or a line through them is carried on.
NAIVE = "as_last_week"
METHODS = {NAIVE: (1, False), "mean_of_4_weeks": (4, False), "line_of_8_weeks": (8, True), "line_of_12_weeks": (12, True)}
LONGEST = max(METHODS, key=lambda name: METHODS[name][0])


def weekly_volumes(priced: DataFrame) -> DataFrame:
    """Parcels and base total per region and whole week: (region, week, parcels,
    base_total), ``week`` being the number of weeks since 1970-01-05.

    The weeks in which the data begins and ends are incomplete and left out;
    weeks without parcels count 0.
    """
    rows = priced.where(F.col("first_scan_at").isNotNull() & F.col("region").isNotNull() & F.col("base_rate").isNotNull())
    week = _week_number(week_start("first_scan_at")).alias("week")
    weekly = (
        rows.groupBy("region", week)
        .agg(F.count(F.lit(1)).alias("parcels"), F.sum("base_rate").alias("base_total"))
        .checkpoint()
    )
    first, last = weekly.agg(F.min("week") + 1, F.max("week") - 1).first()
    if first is None or first > last:
        return weekly.limit(0)
    every = weekly.select("region").distinct().withColumn("week", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return every.join(weekly, ["region", "week"], "left").fillna(0, ["parcels", "base_total"])


def _week_number(monday: Column) -> Column:
    return F.floor((F.unix_date(monday) - F.lit(4)) / 7).cast("int")


def _monday(week: Column) -> Column:
    return F.date_from_unix_date(week * 7 + 4)


def volume_forecasts(weekly: DataFrame, horizon: int) -> DataFrame:
    """Forecasts made at the end of every week for the ``horizon`` following
    ones, by each method: (region, made, week, method, parcels, base_total)."""
    by_week = Window.partitionBy("region").orderBy("week")
    options = []
    for name, (weeks, line) in METHODS.items():
        recent = by_week.rowsBetween(1 - weeks, 0)
        level = (F.regr_intercept("parcels", "week") if line else F.avg("parcels")).over(recent)
        slope = F.regr_slope("parcels", "week").over(recent) if line else F.lit(0.0)
        option = F.struct(F.lit(name).alias("method"), level.alias("level"), slope.alias("slope"))
        options.append(F.when(F.count(F.lit(1)).over(recent) == weeks, option))
    mean_base = F.sum("base_total").over(by_week.rowsBetween(-3, 0)) / F.sum("parcels").over(by_week.rowsBetween(-3, 0))
    made = weekly.select("region", F.col("week").alias("made"), mean_base.alias("mean_base"), F.array_compact(F.array(*options)).alias("options"))
    ahead = made.select("region", "made", "mean_base", F.inline("options")).withColumn(
        "week", F.explode(F.sequence(F.col("made") + 1, F.col("made") + F.lit(horizon)))
    )
    parcels = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("week"))
    return ahead.select(
        "region", "made", "week", "method", parcels.alias("parcels"), (parcels * F.coalesce("mean_base", F.lit(0.0))).alias("base_total")
    )


def with_known_surcharges(forecasts: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``invoice_total``: base total plus the surcharge for each parcel that was
    announced for the week when the forecast was made (0 if none was)."""
    usable = bounded_broadcast(updates.where(F.col("fuel_surcharge").isNotNull()))
    weeks = forecasts.select("region", "made", "week").distinct()
    announced = (
        weeks.join(usable, "region")
        .where((F.col("recorded_at") < _monday(F.col("made") + 1)) & (F.col("effective_at") < _monday(F.col("week") + 1)))
        .groupBy("region", "made", "week")
        .agg(F.max_by("fuel_surcharge", F.struct("effective_at", "recorded_at", "update_id")).alias("fuel_surcharge"))
    )
    surcharge = F.coalesce("fuel_surcharge", F.lit(0.0))
    return forecasts.join(announced, ["region", "made", "week"], "left").select(
        *forecasts.columns, surcharge.alias("fuel_surcharge"), (F.col("base_total") + F.col("parcels") * surcharge).alias("invoice_total")
    )


def invoice_forecast(weekly: DataFrame, updates: DataFrame, horizon: int = 4) -> DataFrame:
    """Invoice totals to expect in the ``horizon`` weeks after the data ends.

    All methods forecast every past week from what was known before it.  For
    each region the one with the smallest mean error makes the forecast, so a
    line is only carried on where that proved best.
    ``typical_error`` is its mean error so many weeks ahead, and
    ``naive_error`` that of "as last week"; both are null without enough weeks
    to test on.
    """
    weekly = weekly.checkpoint()
    forecasts = with_known_surcharges(volume_forecasts(weekly, horizon), updates).checkpoint()
    latest = weekly.agg(F.max("week")).first()[0] or 0
    ahead = (F.col("week") - F.col("made")).alias("ahead")

    # What a week really brought, at the surcharge that applied to it.
    actual = weekly.select("region", F.col("week").alias("made"), "week", "parcels", "base_total")
    actual = with_known_surcharges(actual, updates).select("region", "week", F.col("invoice_total").alias("actual"))
    tested = forecasts.join(actual, ["region", "week"]).withColumn("error", F.abs(F.col("invoice_total") - F.col("actual")))

    # Every method is judged on the weeks that the longest one could forecast too.
    fair = tested.where(F.col("made") >= tested.where(F.col("method") == LONGEST).select(F.min("made")).scalar())
    errors = fair.groupBy("region", "method", ahead).agg(F.avg("error").alias("typical_error")).checkpoint()
    means = errors.groupBy("region", "method").agg(F.avg("typical_error").alias("mean_error"))
    chosen = means.groupBy("region").agg(F.min(F.struct("mean_error", "method"))["method"].alias("chosen"))
    naive = errors.where(F.col("method") == NAIVE).select("region", "ahead", F.col("typical_error").alias("naive_error"))
    return (
        forecasts.where(F.col("made") == latest)
        .withColumn("ahead", ahead)
        .join(chosen, "region", "left")
        .where(F.col("method") == F.coalesce("chosen", F.lit(NAIVE)))
        .join(errors, ["region", "method", "ahead"], "left")
        .join(naive, ["region", "ahead"], "left")
        .select(
            "region",
            _monday(F.col("week")).alias("week_start"),
            "method",
            "parcels",
            "base_total",
            "fuel_surcharge",
            "invoice_total",
            "typical_error",
            "naive_error",
        )
    )

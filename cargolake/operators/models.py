"""Models over shipments and scans: tariff fit, delay risk, transit time.

The tariff fit is closed-form least squares from Spark's built-in regression
aggregates (numerically stable, partially aggregated per task).  The two
learned models are Spark ML pipelines: training and scoring run as
distributed Spark jobs, and categorical lanes are one-hot encoded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.functions.columns import DELAYED
from cargolake.operators import events
from cargolake.operators.joins import bounded_broadcast
from cargolake.operators.reports import MAX_WEIGHT_KG, MIN_WEIGHT_KG
from cargolake.session import checkpoint_root

# Category used for a missing city in model features.
MISSING_CITY = "(missing)"


def tariff_fit(shipments: DataFrame) -> DataFrame:
    """Least-squares line cost = intercept + slope * weight per region.

    The slope and intercept come from co-moment aggregates
    (``regr_sxx``/``regr_sxy``), which merge stably across tasks; regions with
    a single distinct weight (zero spread) have no row.  The RMSE is a second
    pass over the residuals with the per-region coefficients (kept by a
    checkpoint, so that they are fitted once) broadcast, which
    stays accurate where ``syy - sxy^2 / sxx`` would cancel.
    """
    checkpoint_root(shipments.sparkSession)
    usable = shipments.where(
        F.col("weight_kg").between(MIN_WEIGHT_KG, MAX_WEIGHT_KG)
        & F.col("shipping_cost").isNotNull()
        & (F.col("shipping_cost") >= 0)
    ).select("region", "weight_kg", "shipping_cost")
    y, x = F.col("shipping_cost"), F.col("weight_kg")
    stats = usable.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    ).where(F.col("lo") < F.col("hi"))
    slope = F.col("sxy") / F.col("sxx")
    lines = stats.select(
        "region", "rows", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope")
    ).checkpoint()
    u, fit = usable.alias("u"), bounded_broadcast(lines).alias("l")
    residuals = u.join(fit, F.col("u.region").eqNullSafe(F.col("l.region"))).select(
        F.col("l.region").alias("region"),
        "l.rows",
        "l.intercept",
        "l.slope",
        F.pow(
            F.col("u.shipping_cost") - F.col("l.intercept") - F.col("l.slope") * F.col("u.weight_kg"), 2
        ).alias("sq"),
    )
    return residuals.groupBy("region", "rows", "intercept", "slope").agg(
        F.sqrt(F.avg("sq")).alias("rmse")
    )


def _lane_features(numeric: list[str]) -> list:
    """Pipeline stages: index and one-hot the lane cities, impute and
    assemble the numeric columns into ``features``."""
    stages = [
        StringIndexer(
            inputCols=["origin_key", "destination_key"],
            outputCols=["origin_idx", "dest_idx"],
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=["origin_idx", "dest_idx"], outputCols=["origin_vec", "dest_vec"], handleInvalid="keep"
        ),
        Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric], strategy="median"),
        VectorAssembler(
            inputCols=["origin_vec", "dest_vec", *[f"{c}_filled" for c in numeric]], outputCol="features"
        ),
    ]
    return stages


def _with_lane_keys(df: DataFrame) -> DataFrame:
    """Add categorical lane keys; a missing city is a category of its own."""
    return df.withColumn("origin_key", F.coalesce("origin_city", F.lit(MISSING_CITY))).withColumn(
        "destination_key", F.coalesce("destination_city", F.lit(MISSING_CITY))
    )


def _model_input(shipments: DataFrame) -> DataFrame:
    return _with_lane_keys(
        shipments.select(
            "package_id",
            "origin_city",
            "destination_city",
            F.col("weight_kg").cast("double").alias("weight_kg"),
            F.col("shipping_cost").cast("double").alias("shipping_cost"),
            "status",
        )
    )


def _plausible_weight() -> Column:
    """Weights that a model may learn from; missing ones are imputed."""
    return F.col("weight_kg").isNull() | F.col("weight_kg").between(MIN_WEIGHT_KG, MAX_WEIGHT_KG)


def train_delay_model(shipments: DataFrame, train_fraction: float = 1.0, seed: int = 7) -> PipelineModel:
    """Logistic regression of "status is exactly Delayed" on lane, weight and cost.

    Rows with a weight outside the tariff's range or a negative cost are left out
    of training."""
    usable = _plausible_weight() & (F.col("shipping_cost").isNull() | (F.col("shipping_cost") >= 0))
    data = _model_input(shipments).where(usable).withColumn(
        "label", F.coalesce((F.col("status") == F.lit(DELAYED)).cast("double"), F.lit(0.0))
    )
    if train_fraction < 1.0:
        data = data.where(F.rand(seed) < train_fraction)
    pipeline = Pipeline(
        stages=[
            *_lane_features(["weight_kg", "shipping_cost"]),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(data)


def score_delay_risk(model: PipelineModel, shipments: DataFrame) -> DataFrame:
    """Every shipment row with its predicted probability of delay."""
    scored = model.transform(_model_input(shipments))
    return scored.select(
        "package_id",
        "origin_city",
        "destination_city",
        "weight_kg",
        "shipping_cost",
        vector_to_array("probability")[1].alias("delay_probability"),
    )


def transit_training_rows(events_df: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per (parcel, lane) with weight and, for delivered parcels, the
    observed transit hours (null otherwise)."""
    lanes = (
        shipments.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
        .groupBy("package_id", "origin_city", "destination_city")
        .agg(F.avg("weight_kg").alias("weight_kg"))
    )
    transit = events.transit_times(events_df).select("package_id", "transit_hours")
    return lanes.join(transit, "package_id", "left")


def train_transit_model(rows: DataFrame) -> PipelineModel:
    """Linear regression of transit hours on lane and weight (delivered parcels
    with a weight in the tariff's range, or none)."""
    labelled = _with_lane_keys(rows.where(F.col("transit_hours").isNotNull() & _plausible_weight()))
    pipeline = Pipeline(
        stages=[
            *_lane_features(["weight_kg"]),
            LinearRegression(featuresCol="features", labelCol="transit_hours", regParam=0.1),
        ]
    )
    return pipeline.fit(labelled)


def forecast_transit(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted transit hours for every parcel lane, next to the observed value."""
    return model.transform(_with_lane_keys(rows)).select(
        "package_id",
        "origin_city",
        "destination_city",
        "weight_kg",
        "transit_hours",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_transit_hours"),
    )


TARIFF_FIT_SQL = """
WITH usable AS (
  SELECT region, weight_kg, shipping_cost FROM shipment_history
  WHERE weight_kg BETWEEN 0.25 AND 75 AND shipping_cost IS NOT NULL AND shipping_cost >= 0
),
lines AS (
  SELECT region, count(*) AS rows,
         regr_intercept(shipping_cost, weight_kg) AS intercept, regr_slope(shipping_cost, weight_kg) AS slope
  FROM usable GROUP BY region HAVING min(weight_kg) < max(weight_kg)
)
SELECT l.region, l.rows, l.intercept, l.slope,
       sqrt(avg(power(u.shipping_cost - l.intercept - l.slope * u.weight_kg, 2))) AS rmse
FROM usable u JOIN lines l ON u.region IS NOT DISTINCT FROM l.region
GROUP BY l.region, l.rows, l.intercept, l.slope
"""

"""Training rows from taxi trips."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ml import clean_outliers, map_rows, tune_elastic_net
from quarry.session import read_table, run_dir
from quarry.sources.tables import query_parquet

# Accepted range per column: low, high, low itself accepted, high itself accepted.
TRIP_BOUNDS = {
    "passenger_count": (0, 8, False, False),
    "tip_amount": (0, 30, True, False),
    "fare_amount": (1, 150, True, False),
    "trip_distance": (0, 100, False, False),
    "trip_time_in_secs": (30, 7200, False, False),
}
TRIP_FEATURES = ["pickup_hour", "weekday", "passenger_count", "trip_time_in_secs", "trip_distance", "fare_amount"]


def tip_rows(trips: pd.DataFrame) -> pd.DataFrame:
    """The tip as label and six trip columns as features; a missing feature stays NULL."""
    values = trips[TRIP_FEATURES].astype("float64")
    return pd.DataFrame({"trip_id": trips["trip_id"], "label": trips["tip_amount"].astype("float64"),
                         "features": values.astype(object).where(values.notna(), None).to_numpy().tolist()})


def taxi_training_rows(spark: SparkSession, data_dir: str,
                       to_rows: Callable[[pd.DataFrame], pd.DataFrame] = tip_rows) -> DataFrame:
    """Trips without outliers, turned into a label and features by ``to_rows``.
    The cleaned trips are stored and can be queried as ``clean_taxi_trips``."""
    trips = read_table(spark, data_dir, "taxi_trips").where(F.col("payment_type").isin("CSH", "CRD"))
    out = run_dir(spark, "clean_taxi_trips")
    clean_outliers(trips, TRIP_BOUNDS, drop=["medallion", "hack_license"]).write.parquet(out)
    clean = query_parquet(spark, {"clean_taxi_trips": out}, "SELECT * FROM clean_taxi_trips")
    return map_rows(clean, to_rows, "trip_id bigint, label double, features array<double>")


TIP_SETTINGS = {"regParam": [0.01, 0.1], "maxIter": [5, 10], "tol": [1e-4, 1e-5], "elasticNetParam": [0.25, 0.75]}


def taxi_tip_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Tips predicted by a linear model that is tuned and fitted on three quarters of the trips.

    A trip's part follows from its id and ``seed``, so copies of a trip stay together and
    a repeated run splits alike. The chosen settings and the error on held-out trips are
    stored beside the predictions."""
    out = run_dir(spark, "taxi_tip_model")
    draw = lambda salt, parts: F.pmod(F.xxhash64("trip_id", F.lit(salt)), F.lit(parts)).cast("int")
    taxi_training_rows(spark, data_dir).select(
        "*", F.when(draw(seed, 100) < 75, "train").otherwise("test").alias("part"), draw(seed + 1, 3).alias("fold")).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    weights, intercept, settings = tune_elastic_net(rows.where("part = 'train'"), TIP_SETTINGS)
    predicted = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(intercept))
    result = rows.select("trip_id", F.col("label").alias("tip"), "part", predicted.alias("predicted"))
    error = F.sqrt(F.avg(F.when(F.col("part") == "test", F.pow(F.col("predicted") - F.col("tip"), 2))))
    result.agg(*[F.lit(v).alias(k) for k, v in settings.items()], error.alias("test_rmse")).write.parquet(f"{out}/report")
    return result


TAXI_TRAINING_ROWS_SQL = """
SELECT trip_id, CAST(tip_amount AS DOUBLE) AS label, [CAST(pickup_hour AS DOUBLE), CAST(weekday AS DOUBLE),
  CAST(passenger_count AS DOUBLE), CAST(trip_time_in_secs AS DOUBLE), trip_distance, fare_amount] AS features
FROM taxi_trips
WHERE payment_type IN ('CSH', 'CRD') AND passenger_count > 0 AND passenger_count < 8
  AND tip_amount >= 0 AND tip_amount < 30 AND fare_amount >= 1 AND fare_amount < 150
  AND trip_distance > 0 AND trip_distance < 100 AND trip_time_in_secs > 30 AND trip_time_in_secs < 7200
"""

"""Stored least-squares models, so that later runs forecast without fitting.

The store is a versioned table with one row per series, horizon and algorithm. A training run replaces
the rows it has fitted again and keeps all others; readers see the models before or after, never both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.store import read_versioned, write_version

MODEL_KEY = ["series_id", "forecast_horizon", "model_algorithm"]


def save_models(models: DataFrame, base: str, algorithm: str, features: Sequence[str]) -> None:
    """Put ``models`` (``series_id, forecast_horizon, n_train, coef``) into the store at ``base``. Their
    ``coef`` holds the intercept, then one number for each of ``features``."""
    spark = models.sparkSession
    fresh = models.select(
        "series_id", "forecast_horizon", F.lit(algorithm).alias("model_algorithm"), F.col("n_train").alias("training_rows"),
        F.localtimestamp().alias("model_run_at"), F.array(*map(F.lit, features)).alias("features"), "coef",
    )
    stored = read_versioned(spark, base)
    if stored is not None:
        fresh = stored.join(fresh.select(*MODEL_KEY), MODEL_KEY, "left_anti").unionByName(fresh)
    write_version(fresh, base)


def stored_models(spark: SparkSession, base: str) -> DataFrame:
    """The newest model of each series, horizon and algorithm."""
    models = read_versioned(spark, base)
    if models is None:
        raise FileNotFoundError(f"no models are stored at {base}")
    return models

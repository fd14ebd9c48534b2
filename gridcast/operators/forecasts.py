"""Operators over stored forecasts: newest runs, pairing with actuals, run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_SERIES_SCOPE = ("series_id", "forecast_horizon")


def latest_run_rows(forecasts: DataFrame, scope: Sequence[str] = PER_SERIES_SCOPE) -> DataFrame:
    """Rows whose ``model_run_at`` is the newest within ``scope`` (empty scope: table-wide).

    The maxima form a small grouped table joined back on scope and run time; repeated appends
    of the newest run all stay."""
    scope = list(scope)
    newest = forecasts.groupBy(*scope).agg(F.max("model_run_at").alias("model_run_at"))
    if not scope:
        return forecasts.join(F.broadcast(newest), "model_run_at", "left_semi")
    return forecasts.join(newest, [*scope, "model_run_at"], "left_semi")


def pair_with_actuals(forecasts: DataFrame, staged: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the staged load of the same series at exactly ``target_ts`` as ``actual_load_mw``."""
    actual = staged.select("series_id", F.col("ts").alias("target_ts"), F.col("load_mw").alias("actual_load_mw"))
    return forecasts.join(actual, ["series_id", "target_ts"], how)


def error_metrics(paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, RMSE, MAE, R^2 = 1 - SSE/SST, squared correlation and scatter index per group.

    One grouped aggregate of moments; undefined ratios come out NULL rather than raising."""
    e = F.col("predicted_load_mw") - F.col("actual_load_mw")
    a = paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop("actual_load_mw").alias("_vy"),
        F.var_pop("predicted_load_mw").alias("_vp"),
        F.covar_pop("predicted_load_mw", "actual_load_mw").alias("_c"),
        F.avg("actual_load_mw").alias("_my"),
    )
    rmse = F.sqrt("_mse")
    return a.select(
        *keys,
        "n",
        rmse.alias("rmse"),
        "mae",
        F.when(F.col("_vy") != 0, F.lit(1.0) - F.col("_mse") / F.col("_vy")).alias("r2"),
        F.when((F.col("_vy") != 0) & (F.col("_vp") != 0), F.col("_c") * F.col("_c") / (F.col("_vy") * F.col("_vp"))).alias("rsq"),
        F.when(F.col("_my") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * rmse / F.col("_my")).alias("si_pct"),
    )

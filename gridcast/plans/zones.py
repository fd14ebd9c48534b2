"""Zone views of the newest forecast and actual load: even allocation, snapshots, map features.

The zone table is fixed and tiny (a handful of rows); the per-series figures it is combined
with are single-row aggregates, attached to every zone without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import load_band, residual_band, round2
from gridcast.operators.forecasts import latest_run_rows
from gridcast.plans.actuals import latest_actual_rows
from gridcast.plans.forecasts import forecasts_table, latest_prediction_rows, normalise_horizon
from gridcast.plans.sqlfrag import round2_sql
from gridcast.plans.staging import STAGED_LOAD_CTE, staged_load
from gridcast.sources.tables import read_table
from gridcast.sources.zones import with_zone_key

SYSTEM_SERIES = "SYS-NET"

SCAN_ZONES_SQL = """SELECT feature_index, coalesce(zone_id, 'zone_' || CAST(feature_index AS VARCHAR)) AS zone_key, zone_name,
       population, commercial_area_pct, industrial_area_pct, geometry FROM zones"""

ALLOCATE_ZONES_SQL = f"""WITH {STAGED_LOAD_CTE},
lr AS (SELECT f.* FROM forecasts f WHERE f.series_id = 'SYS-NET' AND f.forecast_horizon = 'H1'
       AND f.model_run_at = (SELECT max(model_run_at) FROM forecasts WHERE series_id = 'SYS-NET' AND forecast_horizon = 'H1')),
t AS (SELECT max(ts) AS t FROM lr),
p AS (SELECT coalesce(sum(predicted_load_mw), 0) AS pred FROM lr WHERE ts = (SELECT t FROM t)),
a AS (SELECT (SELECT load_mw FROM staged WHERE series_id = 'SYS-NET' AND ts = (SELECT t FROM t)) AS act),
n AS (SELECT count(*) AS n FROM zones),
z AS (SELECT coalesce(zone_id, 'zone_' || CAST(feature_index AS VARCHAR)) AS zone_key,
             (SELECT t FROM t) AS ts,
             {round2_sql('(SELECT pred FROM p) / (SELECT n FROM n)')} AS predicted_load_mw,
             {round2_sql('(SELECT act FROM a) / (SELECT n FROM n)')} AS actual_load_mw,
             {round2_sql('((SELECT act FROM a) - (SELECT pred FROM p)) / (SELECT n FROM n)')} AS residual_mw
      FROM zones)
SELECT zone_key, ts, predicted_load_mw, actual_load_mw, residual_mw,
       CASE WHEN actual_load_mw IS NULL THEN NULL WHEN actual_load_mw < 100 THEN 'under_100' WHEN actual_load_mw < 200 THEN '100_200'
            WHEN actual_load_mw < 300 THEN '200_300' ELSE '300_plus' END AS load_band,
       CASE WHEN residual_mw IS NULL THEN NULL WHEN abs(residual_mw) < 10 THEN 'under_10' WHEN abs(residual_mw) < 25 THEN '10_25'
            ELSE '25_plus' END AS residual_band
FROM z"""

ZONE_SNAPSHOT_SQL = f"""WITH {STAGED_LOAD_CTE},
lp AS (SELECT ts, predicted_load_mw FROM forecasts WHERE series_id = 'SYS-NET' AND forecast_horizon = 'H1'
       ORDER BY ts DESC, model_run_at DESC, prediction_id DESC LIMIT 1),
la AS (SELECT ts, load_mw FROM staged WHERE series_id = 'SYS-NET' ORDER BY ts DESC LIMIT 1)
SELECT coalesce(zone_id, 'zone_' || CAST(feature_index AS VARCHAR)) AS zone_key,
       coalesce((SELECT predicted_load_mw FROM lp), 0.0) AS predicted_load_mw, (SELECT ts FROM lp) AS prediction_ts,
       coalesce((SELECT load_mw FROM la), 0.0) AS actual_load_mw, (SELECT ts FROM la) AS actual_ts,
       coalesce((SELECT load_mw FROM la), 0.0) - coalesce((SELECT predicted_load_mw FROM lp), 0.0) AS residual_mw
FROM zones"""


def scan_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone collection with a stable, never-null key per zone."""
    return with_zone_key(read_table(spark, root, "zones"))


def with_zones(spark: SparkSession, root: str, figures: DataFrame) -> DataFrame:
    """Every zone paired with the single row of ``figures``, plus ``_n``, the number of zones.

    The zone table is fixed and tiny, so it is gathered into one array; the array and the
    figures row are combined by a one-group aggregate over their union (no join, so no cross
    product) and the zones are exploded again."""
    zones = scan_zones(spark, root)
    zcols = zones.columns
    fcols = figures.columns
    gathered = zones.agg(F.collect_list(F.struct(*zcols)).alias("_zones"))
    both = gathered.unionByName(figures, allowMissingColumns=True).withColumn("_g", F.lit(0))
    one = both.groupBy("_g").agg(F.first("_zones", ignorenulls=True).alias("_zones"), *[F.first(c, ignorenulls=True).alias(c) for c in fcols])
    return one.select(F.explode(F.coalesce("_zones", F.array().cast(gathered.schema["_zones"].dataType))).alias("_z"), F.size("_zones").alias("_n"), *fcols).select(
        "_z.*", "_n", *fcols
    )


def allocation(spark: SparkSession, root: str, series: str = SYSTEM_SERIES, horizon: str = "H1", at: str | None = None) -> DataFrame:
    """Per zone: the series' newest-run prediction and actual at one time divided evenly, with
    residual and bands; the time defaults to the newest forecast time of that run."""
    h = normalise_horizon(horizon)
    runs = latest_run_rows(forecasts_table(spark, root).filter((F.col("series_id") == series) & (F.col("forecast_horizon") == h)))
    if at is None:
        t = runs.groupBy("series_id").agg(F.max("ts").alias("t"))
    else:
        t = spark.range(1).select(F.lit(series).alias("series_id"), F.lit(at).cast("timestamp_ntz").alias("t"))
    pred = runs.join(F.broadcast(t), "series_id").filter(F.col("ts") == F.col("t")).groupBy("series_id").agg(F.sum("predicted_load_mw").alias("pred"))
    staged = staged_load(spark, root).filter(F.col("series_id") == series)
    act = staged.join(F.broadcast(t), "series_id").filter(F.col("ts") == F.col("t")).groupBy("series_id").agg(F.max("load_mw").alias("act"))
    figures = t.join(pred, "series_id", "left").join(act, "series_id", "left").drop("series_id")
    j = with_zones(spark, root, figures)
    pred_v = F.coalesce(F.col("pred"), F.lit(0.0))
    out = j.select(
        "feature_index",
        "zone_key",
        F.col("t").alias("ts"),
        round2(pred_v / F.col("_n")).alias("predicted_load_mw"),
        round2(F.col("act") / F.col("_n")).alias("actual_load_mw"),
        round2((F.col("act") - pred_v) / F.col("_n")).alias("residual_mw"),
    )
    return out.withColumns({"load_band": load_band("actual_load_mw"), "residual_band": residual_band("residual_mw")})


def allocate_zones(spark: SparkSession, root: str, series: str = SYSTEM_SERIES, horizon: str = "H1", at: str | None = None) -> DataFrame:
    """One series' newest-run prediction and actual split evenly across all zones at one time."""
    return allocation(spark, root, series, horizon, at).select(
        "zone_key", "ts", "predicted_load_mw", "actual_load_mw", "residual_mw", "load_band", "residual_band"
    )


def zone_snapshot(spark: SparkSession, root: str, series: str = SYSTEM_SERIES, horizon: str = "H1") -> DataFrame:
    """Every zone with the series' newest undivided prediction and newest actual (0 when absent)."""
    h = normalise_horizon(horizon)
    lp = latest_prediction_rows(forecasts_table(spark, root).filter((F.col("series_id") == series) & (F.col("forecast_horizon") == h)))
    la = latest_actual_rows(staged_load(spark, root).filter(F.col("series_id") == series))
    lp1 = lp.select(F.col("predicted_load_mw").alias("_p"), F.col("ts").alias("prediction_ts"))
    la1 = la.select(F.col("load_mw").alias("_a"), F.col("ts").alias("actual_ts"))
    figures = lp1.unionByName(la1, allowMissingColumns=True)
    j = with_zones(spark, root, figures)
    p = F.coalesce(F.col("_p"), F.lit(0.0))
    a = F.coalesce(F.col("_a"), F.lit(0.0))
    return j.select("zone_key", p.alias("predicted_load_mw"), "prediction_ts", a.alias("actual_load_mw"), "actual_ts", (a - p).alias("residual_mw"))


def zones_to_geojson(spark: SparkSession, root: str, series: str = SYSTEM_SERIES, horizon: str = "H1", at: str | None = None) -> DataFrame:
    """Each zone as a GeoJSON Feature text with geometry, properties and allocated figures."""
    alloc = allocation(spark, root, series, horizon, at).select("feature_index", "predicted_load_mw", "actual_load_mw", "residual_mw")
    z = scan_zones(spark, root).join(alloc, "feature_index", "left")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("zone_key").alias("id"),
        F.col("geometry").alias("geometry"),
        F.struct(
            "zone_name", "population", "commercial_area_pct", "industrial_area_pct", "predicted_load_mw", "actual_load_mw", "residual_mw"
        ).alias("properties"),
    )
    return z.select("feature_index", "zone_key", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")).orderBy("feature_index")

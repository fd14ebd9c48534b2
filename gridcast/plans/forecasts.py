"""Forecast listings and run reports over the stored forecasts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import RMSE_TARGETS, SI_TARGETS, config_label, end_of_day_if_date, lookup, round2, start_of_day_if_date, target_status
from gridcast.functions.sequence import numbered
from gridcast.operators.forecasts import PER_SERIES_SCOPE, error_metrics, latest_run_rows, pair_with_actuals
from gridcast.plans.sqlfrag import round2_sql
from gridcast.plans.staging import STAGED_LOAD_CTE, staged_load
from gridcast.sources.tables import read_table

VALID_HORIZONS = ("H1", "H2", "H3")

LATEST_CTE = """latest AS (
  SELECT f.* FROM forecasts f
  JOIN (SELECT series_id, forecast_horizon, max(model_run_at) AS m FROM forecasts GROUP BY 1, 2) x
    ON x.series_id = f.series_id AND x.forecast_horizon = f.forecast_horizon AND x.m = f.model_run_at
)"""

TARGETS_SQL_CASE = """CASE {h} WHEN 'H1' THEN {a} WHEN 'H2' THEN {b} WHEN 'H3' THEN {c} END"""


def _status_sql(metric: str, target: str) -> str:
    return (f"CASE WHEN {metric} IS NULL OR {target} IS NULL THEN NULL WHEN {metric} <= {target} THEN 'on_target' "
            f"WHEN {metric} <= 1.2 * {target} THEN 'near' ELSE 'below' END")


LATEST_RUN_SQL = f"""WITH {LATEST_CTE}
SELECT prediction_id, series_id, ts, target_ts, forecast_horizon, predicted_load_mw, model_run_at, model_algorithm FROM latest"""

FILTER_PREDICTIONS_SQL = """SELECT prediction_id, series_id, ts, target_ts, forecast_horizon, predicted_load_mw, model_run_at,
       model_algorithm, use_weather, use_rolling
FROM forecasts
WHERE forecast_horizon = 'H2' AND ts >= TIMESTAMP '2024-09-01 00:00:00' AND ts <= TIMESTAMP '2024-12-31 23:59:59.999999'
  AND use_weather = true"""

PREDICTION_LISTING_SQL = f"""WITH {LATEST_CTE}
SELECT prediction_id, series_id, ts, target_ts, predicted_load_mw, model_run_at FROM latest
WHERE forecast_horizon = 'H1' AND ts BETWEEN TIMESTAMP '2024-12-13 00:00:00' AND TIMESTAMP '2024-12-27 00:00:00'
ORDER BY ts DESC, prediction_id DESC LIMIT 10000"""

PREDICTION_HISTORY_SQL = """SELECT row_number() OVER (ORDER BY ts, prediction_id) AS position, prediction_id, series_id, ts, target_ts,
       forecast_horizon, predicted_load_mw, model_run_at FROM forecasts"""

LATEST_PREDICTION_SQL = """SELECT series_id, forecast_horizon, prediction_id, ts, predicted_load_mw, model_run_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, forecast_horizon
                               ORDER BY ts DESC, model_run_at DESC, prediction_id DESC) AS rn FROM forecasts) WHERE rn = 1"""

RECENT_PREDICTIONS_SQL = """SELECT prediction_id, series_id, forecast_horizon, ts, predicted_load_mw, model_run_at FROM forecasts
ORDER BY model_run_at DESC, ts DESC, prediction_id DESC LIMIT 10"""

FORECAST_VS_ACTUAL_SQL = f"""WITH {STAGED_LOAD_CTE}, {LATEST_CTE},
a AS (SELECT series_id, ts, load_mw FROM staged WHERE ts BETWEEN TIMESTAMP '2024-12-25 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'),
p AS (SELECT series_id, ts, predicted_load_mw FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY prediction_id DESC) AS rn FROM latest
        WHERE forecast_horizon = 'H1' AND ts BETWEEN TIMESTAMP '2024-12-25 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00') WHERE rn = 1)
SELECT coalesce(a.series_id, p.series_id) AS series_id, coalesce(a.ts, p.ts) AS ts, a.load_mw AS actual_mw, p.predicted_load_mw AS predicted_mw
FROM a FULL OUTER JOIN p ON a.series_id = p.series_id AND a.ts = p.ts ORDER BY 1, 2"""

RUN_PERFORMANCE_SQL = f"""WITH g AS (
  SELECT forecast_horizon, model_run_at, {round2_sql('avg(run_rmse)')} AS avg_rmse, {round2_sql('avg(run_si_pct)')} AS avg_si_pct,
         count(*) AS rows FROM forecasts GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY forecast_horizon ORDER BY model_run_at DESC) AS rn FROM g),
t AS (SELECT forecast_horizon, model_run_at, avg_rmse, avg_si_pct, rows,
             {TARGETS_SQL_CASE.format(h='forecast_horizon', a='50.0', b='75.0', c='100.0')} AS rmse_target,
             {TARGETS_SQL_CASE.format(h='forecast_horizon', a='5.0', b='7.0', c='10.0')} AS si_target FROM k WHERE rn = 1)
SELECT *, {_status_sql('avg_rmse', 'rmse_target')} AS rmse_status, {_status_sql('avg_si_pct', 'si_target')} AS si_status FROM t"""

LATEST_PER_CONFIG_SQL = """WITH runs AS (SELECT DISTINCT forecast_horizon, model_run_at, model_algorithm, use_weather, use_rolling, run_rmse, run_si_pct FROM forecasts)
SELECT forecast_horizon, use_weather, use_rolling, model_run_at, model_algorithm, run_rmse, run_si_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY forecast_horizon, use_weather, use_rolling
                               ORDER BY model_run_at DESC, run_rmse ASC NULLS LAST, model_algorithm ASC NULLS LAST,
                                        run_si_pct ASC NULLS LAST) AS rn FROM runs) WHERE rn = 1"""

PERFORMANCE_LEADERBOARD_SQL = f"""WITH c AS ({LATEST_PER_CONFIG_SQL}),
l AS (SELECT *, coalesce(replace(model_algorithm, '_', ' '), '') || CASE WHEN use_weather THEN ' (W)' ELSE ' (B)' END
               || CASE WHEN use_rolling THEN '+R' ELSE '' END AS config_label FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY forecast_horizon ORDER BY run_rmse ASC NULLS LAST, config_label,
                                          use_weather NULLS LAST, use_rolling NULLS LAST) AS INTEGER) AS rank FROM l)
SELECT forecast_horizon, use_weather, use_rolling, config_label, run_rmse, rank, rank = 1 AS is_best,
       {_status_sql('run_rmse', TARGETS_SQL_CASE.format(h='forecast_horizon', a='50.0', b='75.0', c='100.0'))} AS rmse_status
FROM r"""

MODEL_STATUS_SQL = """WITH n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY forecast_horizon ORDER BY model_run_at DESC, prediction_id ASC) AS rn
                 FROM forecasts) WHERE rn = 1)
SELECT forecast_horizon, model_version, model_run_at, run_rmse, run_si_pct, model_algorithm,
       CAST((SELECT count(DISTINCT forecast_horizon) FROM forecasts WHERE forecast_horizon IN ('H1', 'H2', 'H3')) AS INTEGER) AS horizons_with_run
FROM n"""

BACKFILL_RESIDUALS_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT f.prediction_id, s.load_mw AS actual_load_mw, s.load_mw - f.predicted_load_mw AS residual_mw
FROM forecasts f LEFT JOIN staged s ON s.series_id = f.series_id AND s.ts = f.target_ts"""

REGRESSION_METRICS_SQL = f"""WITH {STAGED_LOAD_CTE},
p AS (SELECT f.series_id, f.forecast_horizon, f.model_run_at, f.predicted_load_mw AS p, s.load_mw AS y
      FROM forecasts f JOIN staged s ON s.series_id = f.series_id AND s.ts = f.target_ts WHERE f.is_test),
a AS (SELECT series_id, forecast_horizon, model_run_at, count(*) AS n, avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
             var_pop(y) AS vy, var_pop(p) AS vp, covar_pop(p, y) AS c, avg(y) AS my FROM p GROUP BY 1, 2, 3)
SELECT series_id, forecast_horizon, model_run_at, n, sqrt(mse) AS rmse, mae,
       CASE WHEN vy = 0 THEN NULL ELSE 1 - mse / vy END AS r2,
       CASE WHEN vy = 0 OR vp = 0 THEN NULL ELSE c * c / (vy * vp) END AS rsq,
       CASE WHEN my = 0 THEN 0.0 ELSE 100 * sqrt(mse) / my END AS si_pct
FROM a"""

FORECAST_ACCURACY_BY_SERIES_SQL = f"""WITH {STAGED_LOAD_CTE}, {LATEST_CTE},
d AS (SELECT DISTINCT series_id, forecast_horizon, ts, target_ts, predicted_load_mw FROM latest WHERE is_test),
p AS (SELECT d.series_id, d.forecast_horizon, d.predicted_load_mw - s.load_mw AS e, s.load_mw AS y
      FROM d JOIN staged s ON s.series_id = d.series_id AND s.ts = d.target_ts)
SELECT series_id, forecast_horizon, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       100 * avg(abs(e) / y) FILTER (WHERE y <> 0) AS mape_pct
FROM p GROUP BY 1, 2"""

FORECAST_BIAS_BY_HOUR_SQL = f"""WITH {STAGED_LOAD_CTE},
d AS (SELECT DISTINCT series_id, forecast_horizon, model_run_at, ts, target_ts, predicted_load_mw, model_algorithm FROM forecasts),
p AS (SELECT d.forecast_horizon, d.model_algorithm, CAST(hour(d.target_ts) AS INTEGER) AS hour, d.predicted_load_mw - s.load_mw AS e
      FROM d JOIN staged s ON s.series_id = d.series_id AND s.ts = d.target_ts)
SELECT forecast_horizon, model_algorithm, hour, count(*) AS n, avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error FROM p GROUP BY 1, 2, 3"""

RUN_DRIFT_SQL = """WITH g AS (
  SELECT series_id, forecast_horizon, target_ts, count(DISTINCT model_run_at) AS runs, min(predicted_load_mw) AS min_pred,
         max(predicted_load_mw) AS max_pred, arg_max(predicted_load_mw, (model_run_at, prediction_id)) AS latest_pred
  FROM forecasts GROUP BY 1, 2, 3)
SELECT series_id, forecast_horizon, target_ts, runs, min_pred, max_pred, max_pred - min_pred AS spread, latest_pred
FROM g WHERE runs >= 2"""


def forecasts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecasts")


def latest_run(spark: SparkSession, root: str, scope: str = "series") -> DataFrame:
    """Rows of the newest run per series and horizon (``scope="table"``: one table-wide newest run)."""
    keys = PER_SERIES_SCOPE if scope == "series" else ()
    return latest_run_rows(forecasts_table(spark, root), keys).select(
        "prediction_id", "series_id", "ts", "target_ts", "forecast_horizon", "predicted_load_mw", "model_run_at", "model_algorithm"
    )


LATEST_RUN_BY_HORIZON_SQL = """SELECT prediction_id, series_id, ts, target_ts, forecast_horizon, predicted_load_mw, model_run_at, model_algorithm
FROM forecasts f WHERE model_run_at = (SELECT max(model_run_at) FROM forecasts g WHERE g.forecast_horizon = f.forecast_horizon)"""


def latest_run_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each horizon's newest run, one run time for all series: a series that the run left
    out has none."""
    return latest_run_rows(forecasts_table(spark, root), ("forecast_horizon",)).select(
        "prediction_id", "series_id", "ts", "target_ts", "forecast_horizon", "predicted_load_mw", "model_run_at", "model_algorithm"
    )


def normalise_horizon(h: str | None) -> str | None:
    """Trim and upper-case a horizon name; anything but H1, H2, H3 is rejected."""
    if h is None:
        return None
    v = h.strip().upper()
    if v not in VALID_HORIZONS:
        raise ValueError(f"unknown horizon {h!r}")
    return v


def select_predictions(
    forecasts: DataFrame,
    horizon: str | None = None,
    start: str | None = None,
    end: str | None = None,
    use_weather: bool | None = None,
    use_rolling: bool | None = None,
    algorithm: str | None = None,
) -> DataFrame:
    """AND of whichever filters are given; a NULL in a filtered column fails that filter."""
    out = forecasts
    if horizon is not None:
        out = out.filter(F.col("forecast_horizon") == normalise_horizon(horizon))
    if start is not None:
        out = out.filter(F.col("ts") >= start_of_day_if_date(start))
    if end is not None:
        out = out.filter(F.col("ts") <= end_of_day_if_date(end))
    if use_weather is not None:
        out = out.filter(F.col("use_weather") == F.lit(use_weather))
    if use_rolling is not None:
        out = out.filter(F.col("use_rolling") == F.lit(use_rolling))
    if algorithm is not None:
        out = out.filter(F.col("model_algorithm") == F.lit(algorithm))
    return out


def filter_predictions(
    spark: SparkSession,
    root: str,
    horizon: str | None = "h2",
    start: str | None = "2024-09-01",
    end: str | None = "2024-12-31",
    use_weather: bool | None = True,
    use_rolling: bool | None = None,
    algorithm: str | None = None,
) -> DataFrame:
    """Stored forecasts filtered by any given horizon, range, flags and algorithm.

    An invalid horizon yields no rows."""
    f = forecasts_table(spark, root)
    try:
        out = select_predictions(f, horizon, start, end, use_weather, use_rolling, algorithm)
    except ValueError:
        out = f.limit(0)
    return out.select(
        "prediction_id", "series_id", "ts", "target_ts", "forecast_horizon", "predicted_load_mw", "model_run_at",
        "model_algorithm", "use_weather", "use_rolling",
    )


def prediction_listing(
    spark: SparkSession,
    root: str,
    horizon: str = "H1",
    now: str = "2024-12-20 00:00:00",
    days: int = 7,
    latest_run_only: bool = True,
    limit: int = 10000,
) -> DataFrame:
    """Predictions of a horizon within ``days`` of ``now``, newest first, top ``limit``."""
    f = forecasts_table(spark, root)
    if latest_run_only:
        f = latest_run_rows(f)
    n = F.lit(now).cast("timestamp_ntz")
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    f = f.filter((F.col("forecast_horizon") == normalise_horizon(horizon)) & (F.col("ts") >= n - span) & (F.col("ts") <= n + span))
    return f.orderBy(F.col("ts").desc(), F.col("prediction_id").desc()).limit(limit).select(
        "prediction_id", "series_id", "ts", "target_ts", "predicted_load_mw", "model_run_at"
    )


def prediction_history(
    spark: SparkSession,
    root: str,
    horizon: str | None = None,
    start: str | None = None,
    end: str | None = None,
    use_weather: bool | None = None,
    use_rolling: bool | None = None,
    algorithm: str | None = None,
) -> DataFrame:
    """All stored forecasts of all runs, oldest first, numbered from 1 so that a reader can page through
    them. Filters work as in :func:`filter_predictions` and apply before numbering."""
    found = select_predictions(forecasts_table(spark, root), horizon, start, end, use_weather, use_rolling, algorithm)
    rows = found.select("prediction_id", "series_id", "ts", "target_ts", "forecast_horizon", "predicted_load_mw", "model_run_at")
    return numbered(rows, ("ts", "prediction_id")).select("position", *rows.columns)


def latest_prediction_rows(forecasts: DataFrame) -> DataFrame:
    """Per (series, horizon): the greatest ts, then newest run, then largest id."""
    best = F.max(F.struct("ts", "model_run_at", "prediction_id", "predicted_load_mw")).alias("b")
    return forecasts.groupBy("series_id", "forecast_horizon").agg(best).select(
        "series_id", "forecast_horizon", "b.prediction_id", "b.ts", "b.predicted_load_mw", "b.model_run_at"
    )


def latest_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Per series and horizon, the stored prediction with the greatest forecast time, any run."""
    return latest_prediction_rows(forecasts_table(spark, root))


def recent_predictions(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The ``limit`` most recently made predictions."""
    return (
        forecasts_table(spark, root)
        .orderBy(F.col("model_run_at").desc(), F.col("ts").desc(), F.col("prediction_id").desc())
        .limit(limit)
        .select("prediction_id", "series_id", "forecast_horizon", "ts", "predicted_load_mw", "model_run_at")
    )


def forecast_vs_actual(
    spark: SparkSession,
    root: str,
    horizon: str = "H1",
    days: int = 7,
    as_of: str = "2025-01-01 00:00:00",
    time_column: str = "ts",
) -> DataFrame:
    """Actual and newest-run predicted load side by side per series and time, ascending."""
    if days not in (3, 7, 14, 30):
        raise ValueError("days must be 3, 7, 14 or 30")
    if time_column not in ("ts", "target_ts"):
        raise ValueError("time column must be ts or target_ts")
    a = F.lit(as_of).cast("timestamp_ntz")
    lo = a - F.expr(f"INTERVAL {int(days)} DAYS")
    actual = staged_load(spark, root).filter((F.col("ts") >= lo) & (F.col("ts") <= a)).select(
        "series_id", "ts", F.col("load_mw").alias("actual_mw")
    )
    pred = latest_run_rows(forecasts_table(spark, root)).filter(
        (F.col("forecast_horizon") == normalise_horizon(horizon)) & (F.col(time_column) >= lo) & (F.col(time_column) <= a)
    )
    pred = pred.groupBy("series_id", F.col(time_column).alias("ts")).agg(
        F.max(F.struct("prediction_id", "predicted_load_mw"))["predicted_load_mw"].alias("predicted_mw")
    )
    return actual.join(pred, ["series_id", "ts"], "full_outer").select("series_id", "ts", "actual_mw", "predicted_mw").orderBy("series_id", "ts")


def run_summaries(forecasts: DataFrame) -> DataFrame:
    """Per (horizon, run time): rounded mean RMSE and SI%, row count (one row per run)."""
    return forecasts.groupBy("forecast_horizon", "model_run_at").agg(
        round2(F.avg("run_rmse")).alias("avg_rmse"), round2(F.avg("run_si_pct")).alias("avg_si_pct"), F.count(F.lit(1)).alias("rows")
    )


def run_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each horizon's newest run: mean RMSE and SI%, rows, targets and status against them."""
    runs = run_summaries(forecasts_table(spark, root))
    newest = runs.groupBy("forecast_horizon").agg(F.max(F.struct("model_run_at", "avg_rmse", "avg_si_pct", "rows")).alias("r"))
    out = newest.select("forecast_horizon", "r.model_run_at", "r.avg_rmse", "r.avg_si_pct", "r.rows").withColumns(
        {"rmse_target": lookup(RMSE_TARGETS, "forecast_horizon"), "si_target": lookup(SI_TARGETS, "forecast_horizon")}
    )
    return out.withColumns(
        {"rmse_status": target_status("avg_rmse", "rmse_target"), "si_status": target_status("avg_si_pct", "si_target")}
    )


def latest_configs(forecasts: DataFrame, keys: tuple[str, ...] = ("forecast_horizon", "use_weather", "use_rolling")) -> DataFrame:
    """The newest run per configuration key; ties: smaller RMSE, then algorithm name.

    Runs are first reduced to distinct run tuples, a table as small as the number of runs, and
    only that table is ranked."""
    runs = forecasts.select("forecast_horizon", "model_run_at", "model_algorithm", "use_weather", "use_rolling", "run_rmse", "run_si_pct").distinct()
    w = Window.partitionBy(*keys).orderBy(
        F.col("model_run_at").desc(), F.col("run_rmse").asc_nulls_last(), F.col("model_algorithm").asc_nulls_last(),
        F.col("run_si_pct").asc_nulls_last(),
    )
    return runs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_config(spark: SparkSession, root: str) -> DataFrame:
    """Newest run for each horizon, weather and rolling configuration, with its metrics."""
    return latest_configs(forecasts_table(spark, root)).select(
        "forecast_horizon", "use_weather", "use_rolling", "model_run_at", "model_algorithm", "run_rmse", "run_si_pct"
    )


def performance_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each horizon's newest configurations ranked by RMSE, labelled, with the best marked."""
    c = latest_configs(forecasts_table(spark, root)).withColumn("config_label", config_label())
    w = Window.partitionBy("forecast_horizon").orderBy(
        F.col("run_rmse").asc_nulls_last(), F.col("config_label").asc(), F.col("use_weather").asc_nulls_last(), F.col("use_rolling").asc_nulls_last()
    )
    r = c.withColumn("rank", F.row_number().over(w))
    return r.select(
        "forecast_horizon", "use_weather", "use_rolling", "config_label", "run_rmse", "rank",
        (F.col("rank") == 1).alias("is_best"),
        target_status("run_rmse", lookup(RMSE_TARGETS, "forecast_horizon")).alias("rmse_status"),
    )


def model_status(spark: SparkSession, root: str) -> DataFrame:
    """Version, time, metrics and algorithm of each horizon's newest run, and how many of
    H1, H2, H3 have a run."""
    f = forecasts_table(spark, root)
    newest = f.groupBy("forecast_horizon").agg(
        F.max(F.struct("model_run_at", (-F.col("prediction_id")).alias("nid"), "model_version", "run_rmse", "run_si_pct", "model_algorithm")).alias("r")
    )
    per = newest.select("forecast_horizon", "r.model_version", "r.model_run_at", "r.run_rmse", "r.run_si_pct", "r.model_algorithm")
    # One row per horizon present (a handful); gathered into one group to count them, then spread back.
    one = per.groupBy(F.lit(0).alias("_g")).agg(
        F.collect_list(F.struct(*per.columns)).alias("_rows"),
        F.sum(F.col("forecast_horizon").isin(*VALID_HORIZONS).cast("int")).cast("int").alias("horizons_with_run"),
    )
    return one.select(F.explode("_rows").alias("_r"), "horizons_with_run").select("_r.*", "horizons_with_run")


def with_residuals(forecasts: DataFrame, staged: DataFrame) -> DataFrame:
    """Every forecast row with ``actual_load_mw`` and ``residual_mw`` = actual - predicted."""
    paired = pair_with_actuals(forecasts, staged, "left")
    return paired.withColumn("residual_mw", F.col("actual_load_mw") - F.col("predicted_load_mw"))


def backfill_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Residual of each stored forecast once the actual load at its target time is known."""
    return with_residuals(forecasts_table(spark, root), staged_load(spark, root)).select("prediction_id", "actual_load_mw", "residual_mw")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE, R^2, squared correlation and scatter index on test rows per series, horizon, run."""
    f = forecasts_table(spark, root).filter(F.col("is_test") == F.lit(True))
    paired = pair_with_actuals(f, staged_load(spark, root))
    return error_metrics(paired, ["series_id", "forecast_horizon", "model_run_at"])


def forecast_accuracy_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each series' newest run per horizon on its test rows."""
    rows = latest_run_rows(forecasts_table(spark, root)).filter(F.col("is_test") == F.lit(True))
    d = rows.select("series_id", "forecast_horizon", "ts", "target_ts", "predicted_load_mw").distinct()
    p = pair_with_actuals(d, staged_load(spark, root))
    e = F.col("predicted_load_mw") - F.col("actual_load_mw")
    return p.groupBy("series_id", "forecast_horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
        (F.lit(100.0) * F.avg(F.when(F.col("actual_load_mw") != 0, F.abs(e) / F.col("actual_load_mw")))).alias("mape_pct"),
    )


def forecast_bias_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean error by horizon, algorithm and hour of the target time over all stored runs."""
    d = forecasts_table(spark, root).select(
        "series_id", "forecast_horizon", "model_run_at", "ts", "target_ts", "predicted_load_mw", "model_algorithm"
    ).distinct()
    p = pair_with_actuals(d, staged_load(spark, root))
    e = F.col("predicted_load_mw") - F.col("actual_load_mw")
    return p.groupBy("forecast_horizon", "model_algorithm", F.hour("target_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mean_abs_error")
    )


def run_drift(spark: SparkSession, root: str) -> DataFrame:
    """How predictions of one series, horizon and target time change between runs."""
    g = forecasts_table(spark, root).groupBy("series_id", "forecast_horizon", "target_ts").agg(
        F.count_distinct("model_run_at").alias("runs"),
        F.min("predicted_load_mw").alias("min_pred"),
        F.max("predicted_load_mw").alias("max_pred"),
        F.max(F.struct("model_run_at", "prediction_id", "predicted_load_mw"))["predicted_load_mw"].alias("latest_pred"),
    )
    return g.filter(F.col("runs") >= 2).select(
        "series_id", "forecast_horizon", "target_ts", "runs", "min_pred", "max_pred",
        (F.col("max_pred") - F.col("min_pred")).alias("spread"), "latest_pred",
    )

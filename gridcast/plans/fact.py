"""Fact-table and feature jobs: load joined to weather, lags, imputation, rolling means,
horizon targets, engineered features, the chronological split and the training window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import HORIZONS, calendar_parts
from gridcast.functions.sequence import lag_rows, over_series
from gridcast.operators.clean import clean_load
from gridcast.operators.fact import FACT_KEPT_ON_CONFLICT, fact_columns, join_weather, measured_rows, time_lags
from gridcast.operators.features import IMPUTE_DEFAULTS, IMPUTED_COLUMNS, explode_horizons, feature_rows, horizon_columns, impute_measures, impute, with_horizons, with_rolling
from gridcast.operators.staging import FEW_TASKS, stage_load_by_station, tasks_for
from gridcast.plans.staging import STAGED_LOAD_CTE, STAGED_WEATHER_CTE, load_readings, staged_load, stored_load, weather_by_day
from gridcast.session import stored_once
from gridcast.sources.tables import read_table

#: Rows of :func:`imputed_load` that a task looks at in time order.
TASK_ROWS = 250_000

STAGED_BOTH_CTE = STAGED_LOAD_CTE + ",\n" + STAGED_WEATHER_CTE

FACT_RULE_CTE = """fact AS (
  SELECT s.series_id, s.ts, s.load_mw, w.temp_c, w.windspeed_kmh, w.precip_mm, w.humidity_pct,
         lag(s.load_mw, 24) OVER (PARTITION BY s.series_id ORDER BY s.ts) AS lag_24,
         lag(s.load_mw, 168) OVER (PARTITION BY s.series_id ORDER BY s.ts) AS lag_168,
         CAST(hour(s.ts) AS INTEGER) AS hour, CAST(dayofweek(s.ts) AS INTEGER) AS day_of_week,
         CAST(month(s.ts) AS INTEGER) AS month,
         w.temp_c < 18 AS hdd_flag, w.temp_c > 22 AS cdd_flag,
         w.temp_c * coalesce(w.windspeed_kmh, 1) AS windchill, w.temp_c * w.temp_c AS temp_squared,
         false AS is_holiday, CAST(NULL AS DOUBLE) AS commercial_area_pct, CAST(NULL AS DOUBLE) AS industrial_area_pct
  FROM staged s LEFT JOIN load_series r ON r.series_id = s.series_id
  LEFT JOIN wstaged w ON w.station_id = r.station_id AND w.ts = s.ts
)"""

FACT_CTE = f"{STAGED_BOTH_CTE},\n{FACT_RULE_CTE}"

IMPUTED_CTE = FACT_CTE + """,
imputed AS (
  SELECT series_id, ts, load_mw,
         CASE WHEN temp_c IS NULL OR isnan(temp_c) THEN 10.0 ELSE temp_c END AS temp_c,
         CASE WHEN windspeed_kmh IS NULL OR isnan(windspeed_kmh) THEN 15.0 ELSE windspeed_kmh END AS windspeed_kmh,
         CASE WHEN precip_mm IS NULL OR isnan(precip_mm) THEN 0.0 ELSE precip_mm END AS precip_mm,
         coalesce(hour, 0) AS hour, coalesce(day_of_week, 0) AS day_of_week, coalesce(month, 0) AS month,
         coalesce(hdd_flag, false) AS hdd_flag, coalesce(cdd_flag, false) AS cdd_flag, coalesce(is_holiday, false) AS is_holiday,
         coalesce(commercial_area_pct, 0.0) AS commercial_area_pct, coalesce(industrial_area_pct, 0.0) AS industrial_area_pct,
         coalesce(lag_24, 0.0) AS lag_24, coalesce(lag_168, 0.0) AS lag_168
  FROM fact
)"""

TARGETS_ONLY_CTE = """targets AS (
  SELECT * FROM (
    SELECT series_id, ts, 'H1' AS forecast_horizon, load_mw,
           lead(ts, 24) OVER w AS target_ts, lead(load_mw, 24) OVER w AS target_load, lag(load_mw, 24) OVER w AS lag_horizon
    FROM staged WINDOW w AS (PARTITION BY series_id ORDER BY ts)
    UNION ALL
    SELECT series_id, ts, 'H2', load_mw, lead(ts, 48) OVER w, lead(load_mw, 48) OVER w, lag(load_mw, 48) OVER w
    FROM staged WINDOW w AS (PARTITION BY series_id ORDER BY ts)
    UNION ALL
    SELECT series_id, ts, 'H3', load_mw, lead(ts, 168) OVER w, lead(load_mw, 168) OVER w, lag(load_mw, 168) OVER w
    FROM staged WINDOW w AS (PARTITION BY series_id ORDER BY ts)
  ) WHERE target_ts IS NOT NULL
)"""

TARGETS_CTE = STAGED_LOAD_CTE + ",\n" + TARGETS_ONLY_CTE

JOIN_LOAD_WEATHER_SQL = f"""WITH {STAGED_BOTH_CTE}
SELECT s.series_id, s.ts, s.load_mw, r.station_id, w.temp_c, w.windspeed_kmh, w.precip_mm, w.humidity_pct
FROM staged s LEFT JOIN load_series r ON r.series_id = s.series_id
LEFT JOIN wstaged w ON w.station_id = r.station_id AND w.ts = s.ts"""

LOAD_LAGS_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, ts, 'rows' AS mode, load_mw,
       lag(load_mw, 24) OVER (PARTITION BY series_id ORDER BY ts) AS lag_24,
       lag(load_mw, 168) OVER (PARTITION BY series_id ORDER BY ts) AS lag_168
FROM staged
UNION ALL
SELECT s.series_id, s.ts, 'time', s.load_mw, a.load_mw, b.load_mw
FROM staged s
LEFT JOIN staged a ON a.series_id = s.series_id AND a.ts = s.ts - INTERVAL 24 HOUR
LEFT JOIN staged b ON b.series_id = s.series_id AND b.ts = s.ts - INTERVAL 168 HOUR"""

BUILD_FACT_TABLE_SQL = f"""WITH {FACT_CTE}
SELECT * FROM fact"""

IMPUTE_DEFAULTS_SQL = f"""WITH {IMPUTED_CTE}
SELECT series_id, ts, temp_c, windspeed_kmh, precip_mm, hour, day_of_week, month, hdd_flag, cdd_flag, is_holiday,
       commercial_area_pct, industrial_area_pct, lag_24, lag_168
FROM imputed"""

ROLLING_WEATHER_SQL = f"""WITH {IMPUTED_CTE}
SELECT series_id, ts,
       avg(temp_c) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS temp_rolling_24,
       avg(windspeed_kmh) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS wind_rolling_24
FROM imputed"""

HORIZON_TARGETS_SQL = f"""WITH {TARGETS_CTE}
SELECT series_id, ts, forecast_horizon, load_mw, target_ts, target_load, lag_horizon FROM targets"""

ENGINEER_FEATURES_SQL = f"""WITH {IMPUTED_CTE},
{TARGETS_ONLY_CTE},
roll AS (
  SELECT series_id, ts,
         avg(temp_c) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS temp_rolling_24,
         avg(windspeed_kmh) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS wind_rolling_24
  FROM imputed)
SELECT t.series_id, t.ts, t.forecast_horizon,
       sin(2 * pi() * i.hour / 24) AS hour_sin, cos(2 * pi() * i.hour / 24) AS hour_cos,
       sin(2 * pi() * i.day_of_week / 7) AS dow_sin, cos(2 * pi() * i.day_of_week / 7) AS dow_cos,
       sin(2 * pi() * i.month / 12) AS month_sin, cos(2 * pi() * i.month / 12) AS month_cos,
       CAST(i.day_of_week IN (0, 6) AS INTEGER) AS is_weekend,
       CAST(i.hour IN (7, 8, 9, 17, 18, 19) AS INTEGER) AS is_peak_hour,
       CAST(i.is_holiday AS INTEGER) AS is_holiday, coalesce(t.lag_horizon, 0.0) AS lag_horizon,
       i.temp_c, i.windspeed_kmh, i.precip_mm,
       CAST(i.temp_c < 18 AS INTEGER) AS hdd_flag, CAST(i.temp_c > 22 AS INTEGER) AS cdd_flag,
       i.temp_c * i.windspeed_kmh AS windchill, i.temp_c * i.temp_c AS temp_squared,
       r.temp_rolling_24, r.wind_rolling_24, t.target_load
FROM targets t JOIN imputed i USING (series_id, ts) JOIN roll r USING (series_id, ts)"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {TARGETS_CTE}
SELECT series_id, ts, forecast_horizon,
       (row_number() OVER (PARTITION BY series_id, forecast_horizon ORDER BY ts) - 1)
         >= (count(*) OVER (PARTITION BY series_id, forecast_horizon) * 4) // 5 AS is_test
FROM targets"""

TRAINING_WINDOW_SQL = f"""WITH {STAGED_LOAD_CTE},
win AS (SELECT series_id, ts, load_mw FROM staged
        WHERE load_mw IS NOT NULL AND ts >= TIMESTAMP '2023-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00')
SELECT * FROM win WHERE series_id IN (SELECT series_id FROM win GROUP BY series_id HAVING count(*) >= 1000)"""

TRAINING_FAILURES_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, count(*) AS rows, 'fewer than 1000 rows' AS reason FROM staged
WHERE load_mw IS NOT NULL AND ts >= TIMESTAMP '2023-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY series_id HAVING count(*) < 1000"""

REPLAY_RECENT_SQL = f"""WITH {FACT_CTE}
SELECT series_id, ts, load_mw, temp_c, 'historical' AS kind FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS rn FROM fact
  WHERE ts BETWEEN TIMESTAMP '2024-12-30 12:00:00' AND TIMESTAMP '2024-12-31 12:00:00') WHERE rn <= 100"""


FACT_HOLIDAYS_SQL = f"""WITH {FACT_CTE}
SELECT * REPLACE (CAST(ts AS DATE) IN (SELECT holiday_date FROM holidays) AS is_holiday) FROM fact"""

UPSERT_FACT_TABLE_SQL = f"""WITH {FACT_CTE}
SELECT f.* REPLACE (CASE WHEN s.ts IS NULL THEN f.is_holiday ELSE s.is_holiday END AS is_holiday,
                    s.commercial_area_pct AS commercial_area_pct, s.industrial_area_pct AS industrial_area_pct)
FROM fact f LEFT JOIN stored_facts s ON s.series_id = f.series_id AND s.ts = f.ts
UNION ALL BY NAME
SELECT * FROM stored_facts s WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.series_id = s.series_id AND f.ts = s.ts)"""


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_series")


def load_with_weather(spark: SparkSession, root: str, floor_to_hour: bool = False) -> DataFrame:
    tasks = tasks_for(load_readings(spark, root).count())
    return join_weather(staged_load(spark, root).select("series_id", "ts", "load_mw"), registry(spark, root), weather_by_day(spark, root, tasks), floor_to_hour, tasks)


def measured_table(spark: SparkSession, root: str, lags: bool = True) -> DataFrame:
    """Load, lags and weather of every staged key (see ``gridcast.operators.fact.measured_rows``)."""
    staged = stored_load(spark, root) if lags else staged_load(spark, root)
    tasks = tasks_for(load_readings(spark, root).count())
    return measured_rows(staged, registry(spark, root), weather_by_day(spark, root, tasks), lags, tasks)


def fact_table(spark: SparkSession, root: str, lags: bool = True) -> DataFrame:
    """The fact rows of every staged key (see ``gridcast.operators.fact.build_fact``)."""
    return fact_columns(measured_table(spark, root, lags))


def join_load_weather(spark: SparkSession, root: str, floor_to_hour: bool = False) -> DataFrame:
    """Staged load with its station's staged weather at the same time; unmatched load kept."""
    return load_with_weather(spark, root, floor_to_hour).select(
        "series_id", "ts", "load_mw", "station_id", "temp_c", "windspeed_kmh", "precip_mm", "humidity_pct"
    )


def load_lags(spark: SparkSession, root: str, modes: tuple[str, ...] = ("rows", "time")) -> DataFrame:
    """Load 24 and 168 steps earlier per series: counted in rows, in hours, or both (``mode``)."""
    staged = stored_load(spark, root).select("series_id", "ts", "load_mw")
    parts = []
    if "rows" in modes:
        rows = lag_rows(staged, ["series_id"], "load_mw", {"lag_24": 24, "lag_168": 168})
        parts.append(rows.select("series_id", "ts", F.lit("rows").alias("mode"), "load_mw", "lag_24", "lag_168"))
    if "time" in modes:
        timed = time_lags(staged, ["series_id"], "load_mw", {"lag_24": 24, "lag_168": 168})
        parts.append(timed.select("series_id", "ts", F.lit("time").alias("mode"), "load_mw", "lag_24", "lag_168"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly fact table; ``gridcast.plans.store.upsert_fact_table`` merges it into storage."""
    return fact_table(spark, root)


def fact_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with ``is_holiday`` true on every date of the holidays table."""
    facts = fact_table(spark, root)
    dates = read_table(spark, root, "holidays").select(F.col("holiday_date").alias("_date"), F.lit(True).alias("_listed")).distinct()
    joined = facts.join(F.broadcast(dates), F.to_date("ts") == F.col("_date"), "left")
    return joined.withColumn("is_holiday", F.coalesce("_listed", F.lit(False))).select(*facts.columns)


def imputed_fact(spark: SparkSession, root: str, lags: bool = True) -> DataFrame:
    return impute(fact_table(spark, root, lags))


def impute_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with missing weather, calendar, flag, area and lag values filled."""
    return imputed_fact(spark, root).select(*IMPUTED_COLUMNS)


def rolling_weather(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-row means of imputed temperature and wind per series."""
    load = imputed_load(spark, root)
    return with_rolling(load, counted=load).select("series_id", "ts", "temp_rolling_24", "wind_rolling_24")


def targets(spark: SparkSession, root: str, horizons: dict[str, int] = HORIZONS) -> DataFrame:
    """Horizon target rows with the row's position in its series (``_pos``)."""
    staged = stored_load(spark, root).select("series_id", "ts", "load_mw")
    reach = max(horizons.values())
    return explode_horizons(over_series(staged, ["series_id"], lambda w: horizon_columns(w, horizons), before=reach, after=reach), horizons)


def horizon_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per series and horizon: the load h rows ahead (target) and h rows back (lag feature)."""
    return targets(spark, root).select("series_id", "ts", "forecast_horizon", "load_mw", "target_ts", "target_load", "lag_horizon")


def imputed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load and imputed weather of every staged key, written once. All else in a fact row but its lags
    follows from these (see :func:`with_calendar`)."""
    readings = load_readings(spark, root)
    tasks = tasks_for(readings.count())
    stations = registry(spark, root)
    joined = join_weather(stage_load_by_station(clean_load(readings), stations, tasks), stations, weather_by_day(spark, root, tasks))
    return stored_once(impute_measures(joined).select("series_id", "ts", "load_mw", "temp_c", "windspeed_kmh", "precip_mm"), "load-weather")


def tasks_in_order(load: DataFrame) -> int:
    """Tasks for windows over the rows of :func:`imputed_load`."""
    return max(FEW_TASKS, -(-load.count() // TASK_ROWS))


def with_calendar(rows: DataFrame) -> DataFrame:
    """Rows with the calendar parts of ``ts``, and the defaults of columns that are set by hand only."""
    return rows.withColumns({**calendar_parts("ts"), **{c: F.lit(IMPUTE_DEFAULTS[c]) for c in FACT_KEPT_ON_CONFLICT}})


def horizon_rows(load: DataFrame, rolling: bool = True, reread: bool = True) -> DataFrame:
    """One row per staged key with all that features are made of: imputed weather and calendar, and the
    loads of every horizon ahead and back, from the rows of :func:`imputed_load`. Rows whose targets are not
    known yet are among them. With ``reread`` it may be read often without a shuffle."""
    return with_calendar(with_horizons(load, rolling=rolling, counted=load, tasks=tasks_in_order(load) if reread else None))


def features(spark: SparkSession, root: str, use_weather: bool = True, use_rolling: bool = True) -> DataFrame:
    """Feature rows with ``target_load``, ``target_ts``, ``load_mw`` and position ``_pos``."""
    return feature_rows(horizon_rows(imputed_load(spark, root), use_weather and use_rolling, reread=False), use_weather, use_rolling)


def engineer_features(spark: SparkSession, root: str, use_weather: bool = True, use_rolling: bool = True) -> DataFrame:
    """Model feature rows per series, time and horizon, with the target."""
    return features(spark, root, use_weather, use_rolling).drop("target_ts", "load_mw", "_pos")


def mark_split(rows: DataFrame, embargo: int = 0, train_fraction_num: int = 4, train_fraction_den: int = 5, load: DataFrame | None = None) -> DataFrame:
    """``is_test`` for rows carrying ``_pos``: the first floor(0.8 n) positions of each
    (series, horizon) train, the rest test; with an embargo the last ``embargo`` training
    rows are removed. Counts come from a grouped aggregate, not a whole-series window; ``load`` may give
    the readings that all labelled rows are made from, which are quicker to count."""
    keys = ["series_id", "forecast_horizon"]
    if load is None:
        counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    else:  # the last rows of a series have no target
        labelled = F.array(*[F.struct(F.lit(name).alias("forecast_horizon"), (F.col("_all") - h).alias("_n"), F.lit(0).alias("_p0")) for name, h in HORIZONS.items()])
        counts = load.groupBy("series_id").agg(F.count("*").alias("_all")).select("series_id", F.inline(labelled))
    cut = F.floor(F.col("_n") * F.lit(train_fraction_num) / F.lit(train_fraction_den))
    j = rows.join(F.broadcast(counts), keys).withColumn("_rank", F.col("_pos") - F.col("_p0")).withColumn("_cut", cut)
    j = j.withColumn("is_test", F.col("_rank") >= F.col("_cut"))
    if embargo:
        j = j.filter(~((F.col("_rank") < F.col("_cut")) & (F.col("_rank") >= F.col("_cut") - F.lit(embargo))))
    return j.drop("_n", "_p0", "_rank", "_cut")


def chronological_split(spark: SparkSession, root: str, embargo: int = 0) -> DataFrame:
    """Training (first 80%) and test rows of each series and horizon, in time order."""
    return mark_split(targets(spark, root), embargo).select("series_id", "ts", "forecast_horizon", "is_test")


def in_training_window(rows: DataFrame, as_of: str) -> DataFrame:
    """Rows with a load in the two calendar years before ``as_of``."""
    a = F.lit(as_of).cast("timestamp_ntz")
    start = F.add_months(F.to_date(a), -24).cast("timestamp_ntz") + (a - F.to_date(a).cast("timestamp_ntz"))
    return rows.filter(F.col("load_mw").isNotNull() & (F.col("ts") >= start) & (F.col("ts") < a))


def _window_rows(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return in_training_window(staged_load(spark, root), as_of).select("series_id", "ts", "load_mw")


def training_window(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", min_rows: int = 1000) -> DataFrame:
    """Load history of the two calendar years before ``as_of``; series below ``min_rows`` fail
    and contribute nothing (``training_failures`` lists them)."""
    rows = _window_rows(spark, root, as_of)
    ok = rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows).select("series_id")
    return rows.join(ok, "series_id", "left_semi")


def training_failures(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", min_rows: int = 1000) -> DataFrame:
    """Series refused by the training window, with the rows they had."""
    rows = _window_rows(spark, root, as_of)
    return rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") < min_rows).withColumn(
        "reason", F.lit(f"fewer than {min_rows} rows")
    )


def replay_recent(spark: SparkSession, root: str, now: str = "2024-12-31 12:00:00", limit: int = 100) -> DataFrame:
    """The earliest ``limit`` fact rows of the day before ``now`` per series, tagged historical."""
    n = F.lit(now).cast("timestamp_ntz")
    recent = load_with_weather(spark, root).filter((F.col("ts") >= n - F.expr("INTERVAL 24 HOURS")) & (F.col("ts") <= n))
    from pyspark.sql import Window

    ranked = recent.withColumn("_rn", F.row_number().over(Window.partitionBy("series_id").orderBy("ts")))
    return ranked.filter(F.col("_rn") <= limit).select("series_id", "ts", "load_mw", "temp_c", F.lit("historical").alias("kind")).orderBy("series_id", "ts")

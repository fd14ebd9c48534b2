"""Load-shape analytics over staged data: calendar table, holiday effect, daily peaks,
weekly profiles, anomalies, percentiles, active series, zone totals, system balance and
temperature sensitivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import day_of_week, hour_floor, season
from gridcast.functions.spine import spine_hours
from gridcast.operators.clean import clean_load as clean_load_rows
from gridcast.plans.fact import FACT_CTE, load_with_weather, registry
from gridcast.plans.staging import STAGED_LOAD_CTE, load_readings, staged_load
from gridcast.sources.tables import read_table

SYSTEM_SERIES = "SYS-NET"
CAL_START = "2023-01-01 00:00:00"
CAL_END = "2024-12-31 23:00:00"

DATE_DIMENSION_SQL = f"""WITH h AS (
  SELECT holiday_date, min(nm) AS nm FROM (
    SELECT holiday_date, trim(regexp_replace(holiday_name, '\\s+', ' ', 'g')) AS nm FROM holidays)
  GROUP BY holiday_date, lower(nm)),
names AS (SELECT holiday_date, string_agg(nm, '; ' ORDER BY nm) AS holiday_name FROM h GROUP BY holiday_date),
spine AS (SELECT generate_series AS ts FROM generate_series(TIMESTAMP '{CAL_START}', TIMESTAMP '{CAL_END}', INTERVAL 1 HOUR))
SELECT ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) AS INTEGER) AS day_of_week,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       names.holiday_name IS NOT NULL AS is_holiday, names.holiday_name
FROM spine LEFT JOIN names ON names.holiday_date = CAST(spine.ts AS DATE)"""

HOLIDAY_LOAD_EFFECT_SQL = f"""WITH {STAGED_LOAD_CTE},
hd AS (SELECT DISTINCT holiday_date FROM holidays),
x AS (SELECT s.series_id, s.load_mw, hd.holiday_date IS NOT NULL AS hol, dayofweek(s.ts) AS dow
      FROM staged s LEFT JOIN hd ON hd.holiday_date = CAST(s.ts AS DATE)),
a AS (SELECT series_id, avg(load_mw) FILTER (WHERE hol) AS holiday_avg_mw,
             avg(load_mw) FILTER (WHERE NOT hol AND dow BETWEEN 1 AND 5) AS weekday_avg_mw,
             avg(load_mw) FILTER (WHERE NOT hol AND dow IN (0, 6)) AS weekend_avg_mw FROM x GROUP BY series_id)
SELECT *, CASE WHEN weekday_avg_mw = 0 THEN NULL ELSE holiday_avg_mw / weekday_avg_mw END AS holiday_ratio FROM a"""

DAILY_PEAK_LOAD_SQL = f"""WITH {STAGED_LOAD_CTE},
hr AS (SELECT series_id, CAST(ts AS DATE) AS day, date_trunc('hour', ts) AS h, avg(load_mw) AS m FROM staged GROUP BY 1, 2, 3),
e AS (SELECT series_id, day, sum(m) AS energy_mwh FROM hr GROUP BY 1, 2),
d AS (SELECT series_id, CAST(ts AS DATE) AS day, count(*) AS readings, max(load_mw) AS peak_load_mw,
             arg_min(ts, (-load_mw, ts)) AS peak_ts, avg(load_mw) AS avg_load_mw FROM staged GROUP BY 1, 2)
SELECT d.series_id, d.day, d.readings, d.peak_load_mw, d.peak_ts, d.avg_load_mw, e.energy_mwh
FROM d JOIN e USING (series_id, day)"""

HOURLY_PROFILE_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, CAST(dayofweek(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
       avg(load_mw) AS avg_load_mw, stddev_samp(load_mw) AS stddev_load_mw, min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw
FROM staged GROUP BY 1, 2, 3"""

LOAD_ANOMALIES_SQL = f"""WITH {STAGED_LOAD_CTE},
p AS (SELECT series_id, dayofweek(ts) AS dow, hour(ts) AS hr, count(*) AS n, avg(load_mw) AS m, stddev_samp(load_mw) AS sd
      FROM staged GROUP BY 1, 2, 3)
SELECT s.series_id, s.ts, s.load_mw, p.m AS baseline_mw, (s.load_mw - p.m) / p.sd AS z
FROM staged s JOIN p ON p.series_id = s.series_id AND p.dow = dayofweek(s.ts) AND p.hr = hour(s.ts)
WHERE p.n >= 8 AND p.sd > 0 AND abs((s.load_mw - p.m) / p.sd) > 4"""

ZONE_LOAD_TOTALS_SQL = f"""WITH {STAGED_LOAD_CTE},
f AS (SELECT series_id, CASE WHEN zone_id IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL) THEN zone_id ELSE 'unassigned' END AS zone_key
      FROM load_series WHERE lower(trim(kind)) = 'feeder'),
hm AS (SELECT s.series_id, date_trunc('hour', s.ts) AS hour_ts, avg(s.load_mw) AS m FROM staged s
       WHERE s.series_id IN (SELECT series_id FROM f) GROUP BY 1, 2)
SELECT f.zone_key, hm.hour_ts, count(*) AS series_count, sum(hm.m) AS total_load_mw
FROM hm JOIN f USING (series_id) GROUP BY 1, 2"""

SYSTEM_FEEDER_BALANCE_SQL = f"""WITH {STAGED_LOAD_CTE},
f AS (SELECT series_id FROM load_series WHERE lower(trim(kind)) = 'feeder'),
hm AS (SELECT series_id, date_trunc('hour', ts) AS hour_ts, avg(load_mw) AS m FROM staged
       WHERE series_id IN (SELECT series_id FROM f) GROUP BY 1, 2),
fe AS (SELECT hour_ts, sum(m) AS feeder_mw, count(*) AS feeder_count FROM hm GROUP BY 1),
sy AS (SELECT date_trunc('hour', ts) AS hour_ts, avg(load_mw) AS system_mw FROM staged WHERE series_id = '{SYSTEM_SERIES}' GROUP BY 1)
SELECT coalesce(sy.hour_ts, fe.hour_ts) AS hour_ts, sy.system_mw, fe.feeder_mw, fe.feeder_count,
       CASE WHEN sy.system_mw IS NULL OR fe.feeder_mw IS NULL OR sy.system_mw = 0 THEN NULL ELSE fe.feeder_mw / sy.system_mw END AS ratio
FROM sy FULL OUTER JOIN fe ON sy.hour_ts = fe.hour_ts"""

WEATHER_SENSITIVITY_SQL = f"""WITH {FACT_CTE},
v AS (SELECT series_id, load_mw AS y, temp_c AS x FROM fact WHERE temp_c IS NOT NULL AND temp_c BETWEEN -40 AND 40),
a AS (SELECT series_id, count(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my
      FROM v GROUP BY series_id HAVING count(*) >= 2)
SELECT series_id, n, CASE WHEN vx = 0 THEN NULL ELSE cxy / vx END AS slope,
       CASE WHEN vx = 0 THEN NULL ELSE my - cxy / vx * mx END AS intercept,
       CASE WHEN vx = 0 OR vy = 0 THEN NULL ELSE cxy / sqrt(vx * vy) END AS correlation
FROM a"""


def holiday_names(holidays: DataFrame) -> DataFrame:
    """Per holiday date: names trimmed, inner spaces collapsed, distinct ignoring case, sorted, '; '-joined."""
    norm = F.trim(F.regexp_replace("holiday_name", r"\s+", " "))
    per_name = holidays.select("holiday_date", norm.alias("nm")).groupBy("holiday_date", F.lower("nm").alias("_k")).agg(
        F.min("nm").alias("nm")
    )
    return per_name.groupBy("holiday_date").agg(F.array_join(F.array_sort(F.collect_list("nm")), "; ").alias("holiday_name"))


def date_dimension(spark: SparkSession, root: str, start: str = CAL_START, end: str = CAL_END) -> DataFrame:
    """Hourly calendar rows with year, month, day, hour, weekday, season and holiday name."""
    n = spine_hours(start, end)
    spine = spark.range(n).select(F.expr(f"timestampadd(HOUR, id, TIMESTAMP_NTZ '{start}')").alias("ts"))
    names = F.broadcast(holiday_names(read_table(spark, root, "holidays")))
    return (
        spine.join(names, F.to_date(spine["ts"]) == names["holiday_date"], "left")
        .select(
            "ts",
            F.year("ts").alias("year"),
            F.month("ts").alias("month"),
            F.dayofmonth("ts").alias("day"),
            F.hour("ts").alias("hour"),
            day_of_week("ts").alias("day_of_week"),
            season(F.month("ts")).alias("season"),
            F.col("holiday_name").isNotNull().alias("is_holiday"),
            "holiday_name",
        )
    )


def holiday_load_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per series: mean load on holidays, ordinary weekdays and weekends, and the holiday ratio."""
    days = F.broadcast(read_table(spark, root, "holidays").select("holiday_date").distinct())
    s = staged_load(spark, root).select("series_id", "ts", "load_mw")
    x = s.join(days, F.to_date(s["ts"]) == days["holiday_date"], "left").select(
        "series_id", "load_mw", F.col("holiday_date").isNotNull().alias("hol"), day_of_week("ts").alias("dow")
    )
    a = x.groupBy("series_id").agg(
        F.avg(F.when(F.col("hol"), F.col("load_mw"))).alias("holiday_avg_mw"),
        F.avg(F.when(~F.col("hol") & F.col("dow").between(1, 5), F.col("load_mw"))).alias("weekday_avg_mw"),
        F.avg(F.when(~F.col("hol") & F.col("dow").isin(0, 6), F.col("load_mw"))).alias("weekend_avg_mw"),
    )
    return a.withColumn("holiday_ratio", F.try_divide("holiday_avg_mw", "weekday_avg_mw"))


def daily_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Per series and day: readings, peak and its earliest time, mean, and energy from hourly means.

    Two grouped aggregates: per clock hour, then per day, each with map-side partial merging."""
    s = staged_load(spark, root).select("series_id", "ts", "load_mw")
    hourly = s.groupBy("series_id", F.to_date("ts").alias("day"), hour_floor("ts").alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("load_mw").alias("sum"),
        F.min(F.struct((-F.col("load_mw")).alias("neg"), F.col("ts"))).alias("pk"),
    )
    return hourly.groupBy("series_id", "day").agg(
        F.sum("n").alias("readings"),
        (-F.min("pk")["neg"]).alias("peak_load_mw"),
        F.min("pk")["ts"].alias("peak_ts"),
        (F.sum("sum") / F.sum("n")).alias("avg_load_mw"),
        F.sum(F.col("sum") / F.col("n")).alias("energy_mwh"),
    ).select("series_id", "day", F.col("readings").cast("long").alias("readings"), "peak_load_mw", "peak_ts", "avg_load_mw", "energy_mwh")


def profile(staged: DataFrame) -> DataFrame:
    return staged.groupBy("series_id", day_of_week("ts").alias("day_of_week"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("load_mw").alias("avg_load_mw"),
        F.stddev_samp("load_mw").alias("stddev_load_mw"),
        F.min("load_mw").alias("min_load_mw"),
        F.max("load_mw").alias("max_load_mw"),
    )


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical load shape: count, mean, sample deviation, minimum and maximum per weekday and hour."""
    return profile(staged_load(spark, root))


def load_anomalies(spark: SparkSession, root: str, min_readings: int = 8, z_limit: float = 4.0) -> DataFrame:
    """Staged readings more than ``z_limit`` deviations from their weekday-hour baseline.

    The baseline has at most 168 rows per series and is joined back on its key."""
    s = staged_load(spark, root).select("series_id", "ts", "load_mw")
    base = profile(s).filter((F.col("readings") >= min_readings) & (F.col("stddev_load_mw") > 0)).select(
        "series_id", "day_of_week", "hour", F.col("avg_load_mw").alias("baseline_mw"), F.col("stddev_load_mw").alias("_sd")
    )
    x = s.withColumns({"day_of_week": day_of_week("ts"), "hour": F.hour("ts")}).join(base, ["series_id", "day_of_week", "hour"])
    z = (F.col("load_mw") - F.col("baseline_mw")) / F.col("_sd")
    return x.select("series_id", "ts", "load_mw", "baseline_mw", z.alias("z")).filter(F.abs("z") > F.lit(z_limit))


def approx_load_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Load duration figures per series from mergeable quantile sketches (rank error 1/accuracy)."""
    qs = [0.01, 0.5, 0.9, 0.99]
    a = staged_load(spark, root).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("load_mw", qs, accuracy).alias("_q")
    )
    return a.select("series_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p01", "p50", "p90", "p99"])])


def approx_daily_active_series(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Per source and day: distinct reporting series from a HyperLogLog++ sketch, and exact readings."""
    clean = clean_load_rows(load_readings(spark, root))
    return clean.groupBy("source", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("series_id", rsd).alias("active_series"), F.count(F.lit(1)).alias("readings")
    )


def feeder_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per feeder series and clock hour: the mean of its staged readings, with its zone key."""
    zones = F.broadcast(read_table(spark, root, "zones").filter(F.col("zone_id").isNotNull()).select(F.col("zone_id").alias("_z")).distinct())
    feeders = registry(spark, root).filter(F.lower(F.trim("kind")) == "feeder").select("series_id", "zone_id")
    feeders = feeders.join(zones, feeders["zone_id"] == zones["_z"], "left").select(
        "series_id", F.when(F.col("_z").isNotNull(), F.col("zone_id")).otherwise(F.lit("unassigned")).alias("zone_key")
    )
    hm = staged_load(spark, root).groupBy("series_id", hour_floor("ts").alias("hour_ts")).agg(F.avg("load_mw").alias("m"))
    return hm.join(feeders, "series_id")


def zone_load_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly load per zone as the sum of its feeders' hourly means; unknown zones are unassigned."""
    return feeder_hourly(spark, root).groupBy("zone_key", "hour_ts").agg(
        F.count(F.lit(1)).alias("series_count"), F.sum("m").alias("total_load_mw")
    )


def system_feeder_balance(spark: SparkSession, root: str, system_series: str = SYSTEM_SERIES) -> DataFrame:
    """Per clock hour: system net load mean against the sum of feeder hourly means."""
    fe = feeder_hourly(spark, root).groupBy("hour_ts").agg(F.sum("m").alias("feeder_mw"), F.count(F.lit(1)).alias("feeder_count"))
    sy = (
        staged_load(spark, root).filter(F.col("series_id") == system_series)
        .groupBy(hour_floor("ts").alias("hour_ts")).agg(F.avg("load_mw").alias("system_mw"))
    )
    j = sy.join(fe, "hour_ts", "full_outer")
    return j.select("hour_ts", "system_mw", "feeder_mw", "feeder_count", F.try_divide("feeder_mw", "system_mw").alias("ratio"))


def weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per series: least-squares slope and intercept of load on temperature, and correlation."""
    t = F.col("temp_c")
    v = load_with_weather(spark, root).filter(t.isNotNull() & (t >= -40.0) & (t <= 40.0))
    a = v.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("load_mw", "temp_c").alias("cxy"),
        F.var_pop("temp_c").alias("vx"),
        F.var_pop("load_mw").alias("vy"),
        F.avg("temp_c").alias("mx"),
        F.avg("load_mw").alias("my"),
    ).filter(F.col("n") >= 2)
    slope: Column = F.when(F.col("vx") != 0, F.col("cxy") / F.col("vx"))
    return a.select(
        "series_id",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("vx") != 0) & (F.col("vy") != 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
    )

"""Data-quality audits of landed and staged data: holes, gaps, coverage, domains, repeats,
lateness, revisions, registry problems and file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import hour_floor, hours_between, priority, round2
from gridcast.functions.sequence import lag_rows
from gridcast.functions.spine import is_whole_hour, spine_hours
from gridcast.operators.clean import WEATHER_MEASURES
from gridcast.operators.clean import clean_load as clean_load_rows
from gridcast.operators.staging import LOAD_SOURCE_PRIORITY, load_preference
from gridcast.plans.sqlfrag import round2_sql
from gridcast.plans.staging import STAGED_LOAD_CTE, STAGED_WEATHER_CTE, load_readings, staged_load, stored_load, staged_weather, weather_readings
from gridcast.sources.tables import read_table

SPINE_START = "2023-01-01 00:00:00"
SPINE_END = "2024-12-31 23:00:00"
COVERAGE_END = "2024-12-31 23:59:00"

MISSING_HOURS_SQL = f"""WITH {STAGED_LOAD_CTE},
spine AS (SELECT generate_series AS h FROM generate_series(TIMESTAMP '{SPINE_START}', TIMESTAMP '{SPINE_END}', INTERVAL 1 HOUR)),
s AS (SELECT DISTINCT series_id FROM staged)
SELECT s.series_id, spine.h AS missing_ts FROM s CROSS JOIN spine
WHERE NOT EXISTS (SELECT 1 FROM staged st WHERE st.series_id = s.series_id AND st.ts = spine.h)"""

GAP_REPORT_SQL = f"""WITH {STAGED_LOAD_CTE},
p AS (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS prev FROM staged)
SELECT series_id, prev AS gap_start, ts AS gap_end, epoch_us(ts - prev) / 3600000000.0 AS gap_hours
FROM p WHERE prev IS NOT NULL AND ts - prev > INTERVAL 2 HOUR"""

COVERAGE_REPORT_SQL = f"""WITH {STAGED_LOAD_CTE},
inb AS (SELECT * FROM staged WHERE ts BETWEEN TIMESTAMP '{SPINE_START}' AND TIMESTAMP '{COVERAGE_END}'),
p AS (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS prev FROM inb),
g AS (SELECT series_id, count(*) AS gaps FROM p WHERE prev IS NOT NULL AND ts - prev > INTERVAL 2 HOUR GROUP BY series_id),
c AS (SELECT series_id, count(DISTINCT ts) AS d,
             count(*) FILTER (WHERE ts = date_trunc('hour', ts) AND ts <= TIMESTAMP '{SPINE_END}') AS sp FROM inb GROUP BY series_id),
s AS (SELECT DISTINCT series_id FROM staged)
SELECT s.series_id, coalesce(c.d, 0) AS distinct_ts, 17543 AS expected_hours,
       100.0 * coalesce(c.d, 0) / 17543 AS coverage_pct,
       100.0 * coalesce(c.sp, 0) / 17544 AS spine_coverage_pct,
       coalesce(g.gaps, 0) AS gap_count
FROM s LEFT JOIN c USING (series_id) LEFT JOIN g USING (series_id)"""

SOURCE_BREAKDOWN_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT source, count(*) AS rows, min(ts) AS earliest_ts, max(ts) AS latest_ts
FROM staged GROUP BY source ORDER BY rows DESC, source"""

MONTHLY_LOAD_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, strftime(ts, '%Y-%m') AS month, count(*) AS rows, {round2_sql('avg(load_mw)')} AS avg_load_mw,
       min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw
FROM staged GROUP BY 1, 2"""

MONTHLY_WEATHER_SQL = f"""WITH {STAGED_WEATHER_CTE}
SELECT station_id, strftime(ts, '%Y-%m') AS month, count(*) AS rows, {round2_sql('avg(temp_c)')} AS avg_temp_c,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM wstaged GROUP BY 1, 2"""

DOMAIN_AUDIT_SQL = """WITH l AS (SELECT CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END AS v FROM load_readings),
w AS (SELECT CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS t,
             CASE WHEN isnan(windspeed_kmh) THEN NULL ELSE windspeed_kmh END AS wi,
             CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS p,
             CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS h FROM weather_readings)
SELECT 'load_null' AS rule, (SELECT count(*) FROM l) AS checked, (SELECT count(*) FROM l WHERE v IS NULL) AS violations
UNION ALL SELECT 'load_out_of_range', (SELECT count(v) FROM l), (SELECT count(*) FROM l WHERE v < 300 OR v > 3000)
UNION ALL SELECT 'temp_out_of_range', (SELECT count(t) FROM w), (SELECT count(*) FROM w WHERE t < -40 OR t > 40)
UNION ALL SELECT 'wind_out_of_range', (SELECT count(wi) FROM w), (SELECT count(*) FROM w WHERE wi < 0 OR wi > 150)
UNION ALL SELECT 'precip_negative', (SELECT count(p) FROM w), (SELECT count(*) FROM w WHERE p < 0)
UNION ALL SELECT 'humidity_out_of_range', (SELECT count(h) FROM w), (SELECT count(*) FROM w WHERE h < 0 OR h > 100)"""

DUPLICATE_RATE_BY_SOURCE_SQL = """WITH r AS (SELECT source, count(*) AS rows FROM load_readings GROUP BY source),
d AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT * FROM load_readings) GROUP BY source),
k AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT source, series_id, ts FROM load_readings) GROUP BY source)
SELECT r.source, r.rows, r.rows - d.n AS exact_duplicates, r.rows - k.n AS key_repeats
FROM r JOIN d ON r.source IS NOT DISTINCT FROM d.source JOIN k ON r.source IS NOT DISTINCT FROM k.source"""

LATE_ARRIVAL_REPORT_SQL = """WITH x AS (SELECT source, strftime(ts, '%Y-%m') AS month, epoch_us(received_at - ts) / 3600000000.0 AS late
           FROM load_readings)
SELECT source, month, count(*) AS rows, avg(late) AS avg_lateness_h, max(late) AS max_lateness_h,
       count(*) FILTER (WHERE late > 48) AS late_rows, count(*) FILTER (WHERE late < 0) AS early_rows
FROM x GROUP BY 1, 2"""

REVISED_VALUE_REPORT_SQL = f"""WITH {STAGED_LOAD_CTE},
latest AS (
  SELECT series_id, ts, load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
      ORDER BY received_at DESC NULLS LAST,
               CASE source WHEN 'grid_csv' THEN 0 WHEN 'report_page' THEN 1 WHEN 'interconnect' THEN 2 WHEN 'manual' THEN 3 ELSE 4 END,
               row_num DESC NULLS LAST, load_mw DESC) AS rn FROM clean) WHERE rn = 1),
g AS (SELECT series_id, ts, count(*) AS readings, count(DISTINCT load_mw) AS distinct_values,
             min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw FROM clean GROUP BY 1, 2)
SELECT g.series_id, g.ts, g.readings, g.distinct_values, g.min_load_mw, g.max_load_mw,
       s.load_mw AS kept_load_mw, l.load_mw AS latest_load_mw
FROM g JOIN staged s USING (series_id, ts) JOIN latest l USING (series_id, ts)
WHERE g.distinct_values >= 2"""

STATION_COVERAGE_SQL = f"""WITH {STAGED_WEATHER_CTE},
st AS (SELECT DISTINCT station_id FROM weather_readings),
pres AS (SELECT station_id, count(*) AS n FROM wstaged
         WHERE ts = date_trunc('hour', ts) AND ts BETWEEN TIMESTAMP '{SPINE_START}' AND TIMESTAMP '{SPINE_END}' GROUP BY 1),
rev AS (SELECT station_id, count(*) AS n FROM (
          SELECT station_id, ts FROM (SELECT DISTINCT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct FROM wclean)
          GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1),
dep AS (SELECT station_id, count(*) AS n FROM load_series WHERE station_id IS NOT NULL GROUP BY 1)
SELECT st.station_id, coalesce(pres.n, 0) AS present_hours, 17544 - coalesce(pres.n, 0) AS missing_hours,
       coalesce(rev.n, 0) AS revised_hours, coalesce(dep.n, 0) AS dependent_series
FROM st LEFT JOIN pres ON st.station_id IS NOT DISTINCT FROM pres.station_id
        LEFT JOIN rev ON st.station_id IS NOT DISTINCT FROM rev.station_id
        LEFT JOIN dep ON st.station_id = dep.station_id"""

SERIES_REGISTRY_CHECK_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT DISTINCT series_id, issue FROM (
  SELECT series_id, 'zone_missing' AS issue FROM load_series WHERE zone_id IS NULL
  UNION ALL SELECT series_id, 'zone_unknown' FROM load_series
    WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
  UNION ALL SELECT series_id, 'station_missing' FROM load_series
    WHERE station_id IS NULL AND coalesce(lower(trim(kind)), '') <> 'system'
  UNION ALL SELECT series_id, 'station_silent' FROM load_series
    WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT DISTINCT station_id FROM weather_readings WHERE station_id IS NOT NULL)
  UNION ALL SELECT series_id, 'no_readings' FROM load_series
    WHERE series_id NOT IN (SELECT DISTINCT series_id FROM staged WHERE series_id IS NOT NULL)
  UNION ALL SELECT DISTINCT series_id, 'unregistered' FROM load_readings
    WHERE series_id NOT IN (SELECT series_id FROM load_series WHERE series_id IS NOT NULL)
)"""

TABLE_COUNTS_SQL = """SELECT 'load_readings' AS table_name, count(*) AS row_count FROM load_readings
UNION ALL SELECT 'weather_readings', count(*) FROM weather_readings
UNION ALL SELECT 'forecasts', count(*) FROM forecasts
UNION ALL SELECT 'load_series', count(*) FROM load_series
UNION ALL SELECT 'zones', count(*) FROM zones
UNION ALL SELECT 'holidays', count(*) FROM holidays
UNION ALL SELECT 'feed_watermarks', count(*) FROM feed_watermarks
UNION ALL SELECT 'landed_files', count(*) FROM landed_files"""

FEED_FILE_INVENTORY_SQL = """WITH f AS (
  SELECT *, lag(md5(body)) OVER (PARTITION BY path ORDER BY landed_at, file_id) AS prev_hash,
         row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k FROM landed_files)
SELECT feed, strftime(landed_at, '%Y-%m') AS month, count(*) AS files,
       count(*) FILTER (WHERE octet_length(body) = 0) AS empty_files, sum(octet_length(body)) AS total_bytes,
       count(*) FILTER (WHERE k > 1) AS redeliveries,
       count(*) FILTER (WHERE k > 1 AND prev_hash <> md5(body)) AS changed_redeliveries
FROM f GROUP BY 1, 2"""

DEGREE_HOURS_MONTHLY_SQL = f"""WITH {STAGED_WEATHER_CTE}
SELECT station_id, strftime(ts, '%Y-%m') AS month,
       count(*) FILTER (WHERE temp_c BETWEEN -40 AND 40) AS hours,
       coalesce(sum(greatest(18 - temp_c, 0)) FILTER (WHERE temp_c BETWEEN -40 AND 40), 0) AS heating_dh,
       coalesce(sum(greatest(temp_c - 22, 0)) FILTER (WHERE temp_c BETWEEN -40 AND 40), 0) AS cooling_dh,
       count(*) FILTER (WHERE temp_c IS NULL OR NOT (temp_c BETWEEN -40 AND 40)) AS invalid_hours
FROM wstaged GROUP BY 1, 2"""


def missing_hours(spark: SparkSession, root: str, start: str = SPINE_START, end: str = SPINE_END) -> DataFrame:
    """Hours of the inclusive hourly spine that a staged series has no reading for.

    Derived from the holes between consecutive whole-hour readings of each series (plus the
    stretches before the first and after the last), so the work follows the data and the
    answer, not series x spine length. Readings with minutes or seconds fill no hour."""
    staged = stored_load(spark, root)
    series = staged.select("series_id").distinct()
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    first_hour = hour_floor(s + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))
    last_hour = hour_floor(e)
    hourly = staged.filter(is_whole_hour("ts") & (F.col("ts") >= s) & (F.col("ts") <= e)).select("series_id", "ts")
    one = F.expr("INTERVAL 1 HOUR")
    inner = lag_rows(hourly, ["series_id"], "ts", {"_prev": 1}).select(
        "series_id", F.coalesce(F.col("_prev") + one, first_hour).alias("lo"), (F.col("ts") - one).alias("hi")
    )
    tail = hourly.groupBy("series_id").agg(F.max("ts").alias("_last")).select("series_id", (F.col("_last") + one).alias("lo"), last_hour.alias("hi"))
    empty = series.join(hourly.select("series_id").distinct(), "series_id", "left_anti").select("series_id", first_hour.alias("lo"), last_hour.alias("hi"))
    ranges = inner.unionByName(tail).unionByName(empty).filter(F.col("lo") <= F.col("hi"))
    return ranges.select("series_id", F.explode(F.sequence("lo", "hi", one)).alias("missing_ts"))


def gaps(staged: DataFrame, min_hours: float = 2.0) -> DataFrame:
    """Consecutive distinct readings of a series more than ``min_hours`` apart."""
    with_prev = lag_rows(staged.select("series_id", "ts"), ["series_id"], "ts", {"gap_start": 1})
    return (
        with_prev.filter(F.col("gap_start").isNotNull())
        .select("series_id", "gap_start", F.col("ts").alias("gap_end"), hours_between("ts", "gap_start").alias("gap_hours"))
        .filter(F.col("gap_hours") > F.lit(min_hours))
    )


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every gap of more than two hours between consecutive staged readings of each series."""
    return gaps(stored_load(spark, root))


def coverage_report(spark: SparkSession, root: str, start: str = SPINE_START, end: str = COVERAGE_END) -> DataFrame:
    """Share of expected hours with staged data per series, plus the number of gaps."""
    staged = stored_load(spark, root)
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    inb = staged.filter((F.col("ts") >= s) & (F.col("ts") <= e))
    from datetime import datetime

    expected = int((datetime.fromisoformat(end) - datetime.fromisoformat(start)).total_seconds() // 3600)
    spine_start = datetime.fromisoformat(start).replace(minute=0, second=0, microsecond=0).isoformat(sep=" ")
    spine_end = datetime.fromisoformat(end).replace(minute=0, second=0, microsecond=0).isoformat(sep=" ")
    n_spine = spine_hours(spine_start, spine_end)
    in_spine = is_whole_hour("ts") & (F.col("ts") <= F.lit(spine_end).cast("timestamp_ntz"))
    from_spine = staged.filter((F.col("ts") >= F.lit(spine_start).cast("timestamp_ntz")) & (F.col("ts") <= e))
    counts = from_spine.groupBy("series_id").agg(F.count_if(F.col("ts") >= s).alias("distinct_ts"), F.count_if(in_spine).alias("_spine"))
    gap_counts = gaps(inb).groupBy("series_id").agg(F.count(F.lit(1)).alias("gap_count"))
    series = staged.select("series_id").distinct()
    return (
        series.join(counts, "series_id", "left")
        .join(gap_counts, "series_id", "left")
        .select(
            "series_id",
            F.coalesce("distinct_ts", F.lit(0)).cast("long").alias("distinct_ts"),
            F.lit(expected).cast("long").alias("expected_hours"),
            (F.try_divide(F.coalesce("distinct_ts", F.lit(0)) * 100.0, F.lit(expected).cast("double")) if expected else F.lit(0.0)).alias("coverage_pct"),
            (F.try_divide(F.coalesce("_spine", F.lit(0)) * 100.0, F.lit(n_spine).cast("double")) if n_spine else F.lit(0.0)).alias("spine_coverage_pct"),
            F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"),
        )
    )


def source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows, earliest and latest time per source, largest first."""
    return (
        staged_load(spark, root)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("earliest_ts"), F.max("ts").alias("latest_ts"))
        .orderBy(F.col("rows").desc(), F.col("source").asc())
    )


def monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Per series and month: rows, mean (2 places), minimum and maximum load."""
    return (
        staged_load(spark, root)
        .groupBy("series_id", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            round2(F.avg("load_mw")).alias("avg_load_mw"),
            F.min("load_mw").alias("min_load_mw"),
            F.max("load_mw").alias("max_load_mw"),
        )
    )


def monthly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: observations (NULL temperatures included) and temperature stats."""
    return (
        staged_weather(spark, root)
        .groupBy("station_id", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            round2(F.avg("temp_c")).alias("avg_temp_c"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
        )
    )


def _range_rule(c, lo, hi):
    v = F.when(~F.isnan(c), c)
    checked = F.count(v)
    if lo is None:
        bad = F.count_if(v > hi)
    elif hi is None:
        bad = F.count_if(v < lo)
    else:
        bad = F.count_if((v < lo) | (v > hi))
    return checked, bad


def domain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of readings outside the documented domains, one row per rule; nothing is dropped."""
    lv = F.when(~F.isnan("load_mw"), F.col("load_mw"))
    lo_c, lo_b = _range_rule(F.col("load_mw"), 300.0, 3000.0)
    load = load_readings(spark, root).agg(
        F.count(F.lit(1)).alias("n0"), F.count_if(lv.isNull()).alias("b0"), lo_c.alias("n1"), lo_b.alias("b1")
    )
    rules = [
        ("temp_out_of_range", "temp_c", -40.0, 40.0),
        ("wind_out_of_range", "windspeed_kmh", 0.0, 150.0),
        ("precip_negative", "precip_mm", None, 0.0),
        ("humidity_out_of_range", "humidity_pct", 0.0, 100.0),
    ]
    aggs = []
    for i, (_, c, lo, hi) in enumerate(rules):
        if lo is None:
            v = F.when(~F.isnan(c), F.col(c))
            chk, bad = F.count(v), F.count_if(v < F.lit(hi))
        else:
            chk, bad = _range_rule(F.col(c), lo, hi)
        aggs += [chk.alias(f"wn{i}"), bad.alias(f"wb{i}")]
    weather = weather_readings(spark, root).agg(*aggs)
    load_rules = [F.struct(F.lit("load_null").alias("rule"), F.col("n0").alias("checked"), F.col("b0").alias("violations")),
                  F.struct(F.lit("load_out_of_range").alias("rule"), F.col("n1").alias("checked"), F.col("b1").alias("violations"))]
    weather_rules = [F.struct(F.lit(name).alias("rule"), F.col(f"wn{i}").alias("checked"), F.col(f"wb{i}").alias("violations"))
                     for i, (name, *_rest) in enumerate(rules)]
    a = load.select(F.explode(F.array(*load_rules)).alias("r"))
    b = weather.select(F.explode(F.array(*weather_rules)).alias("r"))
    return a.unionByName(b).select("r.rule", "r.checked", "r.violations")


def duplicate_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, exact duplicate rows and repeated (series_id, ts) keys."""
    raw = load_readings(spark, root)
    cols = raw.columns
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).groupBy("source").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_d")
    )
    distinct_keys = raw.groupBy("source", "series_id", "ts").agg(F.count(F.lit(1)).alias("_c")).groupBy("source").agg(
        F.count(F.lit(1)).alias("_k")
    )
    j = distinct_rows.join(distinct_keys, distinct_rows["source"].eqNullSafe(distinct_keys["source"]))
    return j.select(
        distinct_rows["source"],
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("_d")).cast("long").alias("exact_duplicates"),
        (F.col("rows") - F.col("_k")).cast("long").alias("key_repeats"),
    )


def late_arrival_report(spark: SparkSession, root: str, late_hours: float = 48.0) -> DataFrame:
    """How late readings land, per source and month of reading time."""
    lateness = hours_between("received_at", "ts")
    return (
        load_readings(spark, root)
        .select("source", F.date_format("ts", "yyyy-MM").alias("month"), lateness.alias("late"))
        .groupBy("source", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("late").alias("avg_lateness_h"),
            F.max("late").alias("max_lateness_h"),
            F.count_if(F.col("late") > F.lit(late_hours)).alias("late_rows"),
            F.count_if(F.col("late") < F.lit(0.0)).alias("early_rows"),
        )
    )


def revised_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose clean readings disagree: value range, the kept value and the latest value.

    One grouped aggregate: the kept value is the minimum of the staging preference struct, the
    latest is the maximum of (arrival, source priority reversed, line, value)."""
    clean = clean_load_rows(load_readings(spark, root))
    kept = F.min(F.struct(*load_preference(), F.col("load_mw").alias("v")))["v"]
    latest = F.max(
        F.struct(
            F.col("received_at"),
            (-priority("source", LOAD_SOURCE_PRIORITY)).alias("np"),
            F.col("row_num"),
            F.col("load_mw").alias("v"),
        )
    )["v"]
    return (
        clean.groupBy("series_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("load_mw").alias("distinct_values"),
            F.min("load_mw").alias("min_load_mw"),
            F.max("load_mw").alias("max_load_mw"),
            kept.alias("kept_load_mw"),
            latest.alias("latest_load_mw"),
        )
        .filter(F.col("distinct_values") >= 2)
    )


def station_coverage(spark: SparkSession, root: str, start: str = SPINE_START, end: str = SPINE_END) -> DataFrame:
    """Per station: spine hours present and missing in staging, revised hours, dependent series."""
    raw = weather_readings(spark, root)
    n_spine = spine_hours(start, end)
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    present = (
        staged_weather(spark, root)
        .filter(is_whole_hour("ts") & (F.col("ts") >= s) & (F.col("ts") <= e))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("present_hours"))
    )
    cleaned = raw.filter(F.col("ts").isNotNull())
    revised = (
        cleaned.groupBy("station_id", "ts", *WEATHER_MEASURES).agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("station_id", "ts").agg(F.count(F.lit(1)).alias("_v"))
        .filter(F.col("_v") >= 2)
        .groupBy("station_id").agg(F.count(F.lit(1)).alias("revised_hours"))
    )
    dependents = (
        read_table(spark, root, "load_series").filter(F.col("station_id").isNotNull())
        .groupBy("station_id").agg(F.count(F.lit(1)).alias("dependent_series"))
    )
    stations = raw.select("station_id").distinct()
    out = (
        stations.join(present, stations["station_id"].eqNullSafe(present["station_id"]), "left").drop(present["station_id"])
    )
    out = out.join(revised, out["station_id"].eqNullSafe(revised["station_id"]), "left").drop(revised["station_id"])
    out = out.join(dependents, "station_id", "left")
    return out.select(
        "station_id",
        F.coalesce("present_hours", F.lit(0)).cast("long").alias("present_hours"),
        (F.lit(n_spine) - F.coalesce("present_hours", F.lit(0))).cast("long").alias("missing_hours"),
        F.coalesce("revised_hours", F.lit(0)).cast("long").alias("revised_hours"),
        F.coalesce("dependent_series", F.lit(0)).cast("long").alias("dependent_series"),
    )


def series_registry_check(spark: SparkSession, root: str) -> DataFrame:
    """Registry problems: missing or unknown zone, missing or silent station, no readings,
    and readings of series missing from the registry."""
    reg = read_table(spark, root, "load_series")
    zones = F.broadcast(read_table(spark, root, "zones").filter(F.col("zone_id").isNotNull()).select("zone_id").distinct())
    stations = weather_readings(spark, root).filter(F.col("station_id").isNotNull()).select("station_id").distinct()
    staged_ids = staged_load(spark, root).select("series_id").distinct()
    raw_ids = load_readings(spark, root).select("series_id").distinct()

    def issue(df: DataFrame, name: str) -> DataFrame:
        return df.select("series_id", F.lit(name).alias("issue"))

    parts = [
        issue(reg.filter(F.col("zone_id").isNull()), "zone_missing"),
        issue(reg.filter(F.col("zone_id").isNotNull()).join(zones, "zone_id", "left_anti"), "zone_unknown"),
        issue(reg.filter(F.col("station_id").isNull() & (F.coalesce(F.lower(F.trim("kind")), F.lit("")) != "system")), "station_missing"),
        issue(reg.filter(F.col("station_id").isNotNull()).join(stations, "station_id", "left_anti"), "station_silent"),
        issue(reg.join(staged_ids, "series_id", "left_anti"), "no_readings"),
        issue(raw_ids.join(reg.filter(F.col("series_id").isNotNull()).select("series_id"), "series_id", "left_anti"), "unregistered"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled total row count of each stored table, repeated and dirty rows included."""
    names = ["load_readings", "weather_readings", "forecasts", "load_series", "zones", "holidays", "feed_watermarks", "landed_files"]
    out = None
    for n in names:
        part = read_table(spark, root, n).select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per feed and month: files, empty files, bytes, re-delivered and changed paths.

    Bodies are compared through a digest, and the previous delivery of a path is found with the
    chunked positional lag, so large bodies never travel through the ordering shuffle."""
    files = read_table(spark, root, "landed_files").select(
        "file_id", "feed", "path", "landed_at", F.length("body").alias("_bytes"), F.sha2("body", 256).alias("_hash")
    )
    with_prev = lag_rows(files, ["path"], "_hash", {"_prev_hash": 1}, order=("landed_at", "file_id"))
    first = F.col("_pos") == 0
    return with_prev.groupBy("feed", F.date_format("landed_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_bytes") == 0).alias("empty_files"),
        F.sum("_bytes").cast("long").alias("total_bytes"),
        F.count_if(~first).alias("redeliveries"),
        F.count_if(~first & (F.col("_prev_hash") != F.col("_hash"))).alias("changed_redeliveries"),
    )


def degree_hours_monthly(spark: SparkSession, root: str, heat_base: float = 18.0, cool_base: float = 22.0) -> DataFrame:
    """Heating and cooling degree hours per station and month from valid staged temperatures."""
    t = F.col("temp_c")
    valid = t.isNotNull() & (t >= -40.0) & (t <= 40.0)
    return (
        staged_weather(spark, root)
        .groupBy("station_id", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.count_if(valid).alias("hours"),
            F.coalesce(F.sum(F.when(valid, F.greatest(F.lit(heat_base) - t, F.lit(0.0)))), F.lit(0.0)).alias("heating_dh"),
            F.coalesce(F.sum(F.when(valid, F.greatest(t - F.lit(cool_base), F.lit(0.0)))), F.lit(0.0)).alias("cooling_dh"),
            F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid_hours"),
        )
    )

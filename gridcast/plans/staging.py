"""Cleaning and staging jobs over the landed readings, and the counts that describe them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.clean import WEATHER_MEASURES
from gridcast.operators.clean import clean_load as clean_load_rows
from gridcast.operators.clean import clean_weather as clean_weather_rows
from gridcast.operators.staging import LOAD_SOURCE_PRIORITY, stage_load, tasks_for
from gridcast.operators.staging import stage_weather as stage_weather_rows
from gridcast.session import stored_once
from gridcast.sources.tables import read_table

# Reference SQL (DuckDB dialect) for the clean and staged tables, reused by later queries.
CLEAN_LOAD_CTE = """clean AS (
  SELECT * FROM load_readings
  WHERE ts IS NOT NULL AND load_mw IS NOT NULL AND NOT isnan(load_mw) AND load_mw BETWEEN 300 AND 3000
)"""

STAGED_LOAD_CTE = CLEAN_LOAD_CTE + """,
staged AS (
  SELECT series_id, ts, load_mw, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, ts
      ORDER BY CASE source WHEN 'grid_csv' THEN 0 WHEN 'report_page' THEN 1
                           WHEN 'interconnect' THEN 2 WHEN 'manual' THEN 3 ELSE 4 END,
               received_at NULLS LAST, file_path NULLS LAST, row_num NULLS LAST, load_mw) AS rn
    FROM clean) WHERE rn = 1
)"""

STAGED_WEATHER_CTE = """wclean AS (
  SELECT station_id, ts,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(windspeed_kmh) THEN NULL ELSE windspeed_kmh END AS windspeed_kmh,
         CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
         source, received_at
  FROM weather_readings WHERE ts IS NOT NULL
),
wstaged AS (
  SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, ts
      ORDER BY received_at NULLS LAST,
               CASE source WHEN 'station_csv' THEN 0 WHEN 'daily_feed' THEN 1 ELSE 2 END,
               temp_c NULLS LAST, windspeed_kmh NULLS LAST, precip_mm NULLS LAST, humidity_pct NULLS LAST) AS rn
    FROM wclean) WHERE rn = 1
)"""

CLEAN_LOAD_SQL = f"""WITH {CLEAN_LOAD_CTE}
SELECT series_id, ts, load_mw, source, received_at, false AS is_processed FROM clean"""

CLEAN_WEATHER_SQL = f"""WITH {STAGED_WEATHER_CTE}
SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct, source, received_at FROM wclean"""

SEED_HISTORY_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, ts, load_mw, source, CAST(NULL AS TIMESTAMP) AS inserted_at, false AS is_processed FROM staged"""

STAGE_WEATHER_SQL = f"""WITH {STAGED_WEATHER_CTE}
SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct, source, CAST(NULL AS TIMESTAMP) AS inserted_at
FROM wstaged"""

MERGE_SOURCES_SQL = """WITH chosen AS (
  SELECT * FROM load_readings
  WHERE ts IS NOT NULL AND load_mw IS NOT NULL AND NOT isnan(load_mw) AND load_mw BETWEEN 300 AND 3000
    AND (source IN ('grid_csv', 'interconnect') OR (source = 'report_page' AND ts >= TIMESTAMP '2025-01-01 00:00:00'))
)
SELECT series_id, ts, load_mw, source FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series_id, ts
    ORDER BY CASE source WHEN 'grid_csv' THEN 0 WHEN 'report_page' THEN 1 ELSE 2 END,
             received_at NULLS LAST, file_path NULLS LAST, row_num NULLS LAST, load_mw) AS rn
  FROM chosen) WHERE rn = 1"""

INGEST_COUNTS_SQL = f"""WITH {STAGED_LOAD_CTE},
landed AS (
  SELECT source, count(*) AS landed,
         count(*) FILTER (WHERE NOT (ts IS NOT NULL AND load_mw IS NOT NULL AND NOT isnan(load_mw)
                                     AND load_mw BETWEEN 300 AND 3000)) AS dirty
  FROM load_readings GROUP BY source
),
ins AS (SELECT source, count(*) AS inserted FROM staged GROUP BY source)
SELECT l.source, l.landed, l.dirty, l.landed - l.dirty - coalesce(i.inserted, 0) AS skipped,
       coalesce(i.inserted, 0) AS inserted
FROM landed l LEFT JOIN ins i ON l.source IS NOT DISTINCT FROM i.source"""


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_readings")


def weather_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_readings")


def staged_load(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Staged load (series_id, ts, load_mw, source, *extra) rebuilt from every landed reading."""
    readings = load_readings(spark, root)
    return stage_load(clean_load_rows(readings), extra=extra, tasks=tasks_for(readings.count()))


def stored_load(spark: SparkSession, root: str) -> DataFrame:
    """Staged load, written once: for jobs that look at it from several sides."""
    return stored_once(staged_load(spark, root), "staged-load")


def staged_weather(spark: SparkSession, root: str) -> DataFrame:
    """Staged weather: one observation per (station_id, ts)."""
    readings = weather_readings(spark, root)
    return stage_weather_rows(clean_weather_rows(readings), tasks=tasks_for(readings.count()))


def weather_by_day(spark: SparkSession, root: str, tasks: int | None) -> DataFrame:
    """Staged weather dealt out to ``tasks`` by station and day, for a join with load dealt out alike."""
    return stage_weather_rows(clean_weather_rows(weather_readings(spark, root)), tasks=tasks, keep_day=True)


def clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Usable load readings with provenance, repeats kept."""
    return clean_load_rows(load_readings(spark, root)).select(
        "series_id", "ts", "load_mw", "source", "received_at", "is_processed"
    )


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather observations with a time, NaN measures as NULL, repeats kept."""
    return clean_weather_rows(weather_readings(spark, root)).select(
        "station_id", "ts", *WEATHER_MEASURES, "source", "received_at"
    )


def seed_history(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of load staging: clean, merge sources by priority, one row per series and time."""
    return staged_load(spark, root).select(
        "series_id",
        "ts",
        "load_mw",
        "source",
        F.localtimestamp().alias("inserted_at"),
        F.lit(False).alias("is_processed"),
    )


def stage_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather staging: one observation per station and hour, the first arrival winning."""
    return staged_weather(spark, root).select(
        "station_id", "ts", *WEATHER_MEASURES, "source", F.localtimestamp().alias("inserted_at")
    )


def merge_sources(
    spark: SparkSession,
    root: str,
    sources: Sequence[str] = ("grid_csv", "report_page", "interconnect"),
    starts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge chosen sources in priority order, each from its own start time; first source wins."""
    starts = {"report_page": "2025-01-01 00:00:00"} if starts is None else dict(starts)
    readings = load_readings(spark, root).filter(F.col("source").isin(*sources))
    for src, start in starts.items():
        readings = readings.filter((F.col("source") != F.lit(src)) | (F.col("ts") >= F.lit(start).cast("timestamp_ntz")))
    return stage_load(clean_load_rows(readings), source_priority=tuple(sources)).select("series_id", "ts", "load_mw", "source")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows landed, rejected as dirty, skipped as duplicates, and inserted."""
    raw = load_readings(spark, root)
    clean_flag = F.col("ts").isNotNull() & F.col("load_mw").isNotNull() & ~F.isnan("load_mw") & F.col("load_mw").between(300.0, 3000.0)
    landed = raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(~F.coalesce(clean_flag, F.lit(False))).alias("dirty")
    )
    inserted = staged_load(spark, root).groupBy("source").agg(F.count(F.lit(1)).alias("inserted"))
    j = landed.join(inserted, landed["source"].eqNullSafe(inserted["source"]), "left").select(
        landed["source"], "landed", "dirty", F.coalesce(inserted["inserted"], F.lit(0)).alias("inserted")
    )
    return j.select(
        "source", "landed", "dirty", (F.col("landed") - F.col("dirty") - F.col("inserted")).alias("skipped"), "inserted"
    )


__all__ = [
    "LOAD_SOURCE_PRIORITY",
    "clean_load",
    "clean_weather",
    "seed_history",
    "stage_weather",
    "merge_sources",
    "ingest_counts",
    "staged_load",
    "staged_weather",
]

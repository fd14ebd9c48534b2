"""Daily extraction runs: take each source's new window, insert only keys staging lacks,
then move the source's watermark. The run's writer appends to staging first and replaces
the watermark table only after that append has succeeded, so a crash replays harmlessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.clean import WEATHER_MEASURES
from gridcast.operators.clean import clean_load as clean_load_rows
from gridcast.operators.clean import clean_weather as clean_weather_rows
from gridcast.operators.incremental import advance, candidates, choose_first, met_keys, new_rows, stored_rows
from gridcast.operators.staging import load_preference, weather_preference
from gridcast.plans.staging import CLEAN_LOAD_CTE, load_readings, weather_readings
from gridcast.session import stored_once
from gridcast.sources.tables import read_table

LOAD_AS_OF = "2025-01-01 06:00:00"
WEATHER_AS_OF = "2025-01-01 06:30:00"


def _window_sql(as_of: str, src_table: str) -> str:
    return f"""src AS (SELECT DISTINCT source FROM {src_table}),
win AS (SELECT src.source, coalesce(w.last_extracted + INTERVAL 1 HOUR, TIMESTAMP '{as_of}' - INTERVAL 1 DAY) AS ws,
               date_trunc('day', TIMESTAMP '{as_of}') - INTERVAL 1 SECOND AS we
        FROM src LEFT JOIN feed_watermarks w ON w.source_name = src.source)"""


INCREMENTAL_CTE = f"""{CLEAN_LOAD_CTE},
{_window_sql(LOAD_AS_OF, 'load_readings')},
cand AS (SELECT c.* FROM clean c JOIN win ON win.source = c.source
         WHERE c.received_at <= TIMESTAMP '{LOAD_AS_OF}' AND c.ts BETWEEN win.ws AND win.we),
stored AS (SELECT DISTINCT c.series_id, c.ts FROM clean c JOIN feed_watermarks w ON w.source_name = c.source
           WHERE w.status <> 'PENDING' AND c.received_at <= w.updated_at),
fresh AS (SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.series_id = cand.series_id AND s.ts = cand.ts)),
ins AS (SELECT series_id, ts, load_mw, source FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts
    ORDER BY CASE source WHEN 'grid_csv' THEN 0 WHEN 'report_page' THEN 1 WHEN 'interconnect' THEN 2 WHEN 'manual' THEN 3 ELSE 4 END,
             received_at NULLS LAST, file_path NULLS LAST, row_num NULLS LAST, load_mw) AS rn FROM fresh) WHERE rn = 1)"""

INCREMENTAL_LOAD_INGEST_SQL = f"""WITH {INCREMENTAL_CTE}
SELECT series_id, ts, load_mw, source, TIMESTAMP '{LOAD_AS_OF}' AS inserted_at, false AS is_processed FROM ins"""

ADVANCE_WATERMARKS_SQL = f"""WITH {INCREMENTAL_CTE},
b AS (SELECT source AS source_name, max(ts) AS mx, count(*) AS n FROM ins GROUP BY source)
SELECT coalesce(w.source_name, b.source_name) AS source_name,
       CASE WHEN b.n > 0 THEN greatest(coalesce(w.last_extracted, b.mx), b.mx) ELSE w.last_extracted END AS last_extracted,
       CASE WHEN b.n > 0 THEN b.n ELSE w.rows_inserted END AS rows_inserted,
       CASE WHEN b.n > 0 THEN 'OK' ELSE w.status END AS status,
       CASE WHEN b.n > 0 THEN TIMESTAMP '{LOAD_AS_OF}' ELSE w.updated_at END AS updated_at
FROM feed_watermarks w FULL OUTER JOIN b ON w.source_name = b.source_name"""

INCREMENTAL_WEATHER_INGEST_SQL = f"""WITH wclean AS (
  SELECT station_id, ts,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(windspeed_kmh) THEN NULL ELSE windspeed_kmh END AS windspeed_kmh,
         CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
         source, received_at FROM weather_readings WHERE ts IS NOT NULL),
{_window_sql(WEATHER_AS_OF, 'weather_readings')},
cand AS (SELECT c.* FROM wclean c JOIN win ON win.source = c.source
         WHERE c.received_at <= TIMESTAMP '{WEATHER_AS_OF}' AND c.ts BETWEEN win.ws AND win.we),
stored AS (SELECT DISTINCT c.station_id, c.ts FROM wclean c JOIN feed_watermarks w ON w.source_name = c.source
           WHERE w.status <> 'PENDING' AND c.received_at <= w.updated_at),
fresh AS (SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.station_id = cand.station_id AND s.ts = cand.ts))
SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct, source, TIMESTAMP '{WEATHER_AS_OF}' AS inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts
    ORDER BY received_at NULLS LAST, CASE source WHEN 'station_csv' THEN 0 WHEN 'daily_feed' THEN 1 ELSE 2 END,
             temp_c NULLS LAST, windspeed_kmh NULLS LAST, precip_mm NULLS LAST, humidity_pct NULLS LAST) AS rn FROM fresh) WHERE rn = 1"""


def watermarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_watermarks")


def load_batch(
    readings: DataFrame,
    wm: DataFrame,
    as_of: str,
    stored: DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The rows one daily load run inserts: windowed clean readings whose key staging lacks.

    ``stored`` holds the (series_id, ts) keys already staged; without it they are derived from
    the readings that arrived before each source's last recorded update."""
    clean = clean_load_rows(readings)
    cand = candidates(clean, wm, as_of, start, end)
    if stored is None:
        cand = stored_once(cand, "load-candidates")
        stored = met_keys(stored_rows(clean, wm), cand, ["series_id", "ts"], readings.count())
    choose = choose_first(["series_id", "ts"], load_preference(), ["load_mw", "source"])
    return new_rows(cand, stored, ["series_id", "ts"], choose)


def incremental_load_ingest(
    spark: SparkSession, root: str, as_of: str = LOAD_AS_OF, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Daily load run: per-source new window, cleaned, inserting only keys staging lacks."""
    batch = load_batch(load_readings(spark, root), watermarks(spark, root), as_of, start=start, end=end)
    return batch.select(
        "series_id", "ts", "load_mw", "source", F.lit(as_of).cast("timestamp_ntz").alias("inserted_at"), F.lit(False).alias("is_processed")
    )


def advance_watermarks(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Per-source cursor after one daily load run, moved only by inserted rows, never backwards."""
    wm = watermarks(spark, root)
    batch = load_batch(load_readings(spark, root), wm, as_of)
    return advance(wm, batch, as_of)


def weather_batch(
    readings: DataFrame,
    wm: DataFrame,
    as_of: str,
    stored: DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The rows one daily weather run inserts (station hours that staging lacks)."""
    clean = clean_weather_rows(readings)
    cand = candidates(clean, wm, as_of, start, end)
    if stored is None:
        cand = stored_once(cand, "weather-candidates")
        stored = met_keys(stored_rows(clean, wm), cand, ["station_id", "ts"], readings.count())
    choose = choose_first(["station_id", "ts"], weather_preference(), [*WEATHER_MEASURES, "source"])
    return new_rows(cand, stored, ["station_id", "ts"], choose)


def incremental_weather_ingest(
    spark: SparkSession, root: str, as_of: str = WEATHER_AS_OF, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Daily weather run: per-source new window, inserting only station hours staging lacks."""
    batch = weather_batch(weather_readings(spark, root), watermarks(spark, root), as_of, start=start, end=end)
    return batch.select("station_id", "ts", *WEATHER_MEASURES, "source", F.lit(as_of).cast("timestamp_ntz").alias("inserted_at"))


def advance_weather_watermarks(spark: SparkSession, root: str, as_of: str = WEATHER_AS_OF) -> DataFrame:
    """Weather sources' cursors after one daily weather run."""
    wm = watermarks(spark, root)
    return advance(wm, weather_batch(weather_readings(spark, root), wm, as_of), as_of)

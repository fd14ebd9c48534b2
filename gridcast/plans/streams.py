"""Streaming jobs over the stored reading tables: each lays its table out in order of arrival, reads
that as a file stream, runs the ingest to completion with an available-now trigger under a fresh
folder of the shared checkpoint directory, and returns what the stream wrote."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.clean import WEATHER_MEASURES
from gridcast.plans.staging import CLEAN_LOAD_CTE, STAGE_WEATHER_SQL
from gridcast.session import run_dir
from gridcast.streaming.ingest import (
    LOAD_STAGING_SCHEMA, WEATHER_KEYS, WEATHER_STAGING_SCHEMA, stream_live_actuals, stream_load_to_staging, stream_table_feed, stream_weather_to_staging,
)

FEED_SCHEMA = "series_id string, ts timestamp_ntz, load_mw double, kind string, batch_id long"


FIRST_ARRIVAL_CTE = CLEAN_LOAD_CTE + """,
arrived AS (
  SELECT series_id, ts, load_mw, source, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
      ORDER BY received_at NULLS LAST,
               CASE source WHEN 'grid_csv' THEN 0 WHEN 'report_page' THEN 1 WHEN 'interconnect' THEN 2 WHEN 'manual' THEN 3 ELSE 4 END,
               file_path NULLS LAST, row_num NULLS LAST, load_mw) AS rn FROM clean) WHERE rn = 1
)"""

STREAM_LOAD_INGEST_SQL = f"""WITH {FIRST_ARRIVAL_CTE}
SELECT series_id, ts, load_mw, source, CAST(NULL AS TIMESTAMP) AS inserted_at, false AS is_processed FROM arrived"""

STAGING_INSERT_FEED_SQL = f"""WITH {FIRST_ARRIVAL_CTE}
SELECT series_id, ts, load_mw, source FROM arrived"""

STREAM_WEATHER_INGEST_SQL = f"""SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct, source FROM ({STAGE_WEATHER_SQL})"""

LIVE_ACTUALS_FEED_SQL = f"""WITH {FIRST_ARRIVAL_CTE},
x AS (SELECT *, max(ts) OVER (PARTITION BY series_id ORDER BY received_at
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mb FROM arrived)
SELECT series_id, ts, load_mw, 'live_actual' AS kind FROM x
WHERE ts > greatest(TIMESTAMP '2024-12-01 00:00:00', coalesce(mb, TIMESTAMP '2024-12-01 00:00:00'))"""


log = logging.getLogger(__name__)

#: Files that one micro-batch takes at most.
FILES_PER_BATCH = 32


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders or globs; a single-file table is named by a glob matching only it."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, _, tail = path.rpartition("/")
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def reading_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """A folder of Parquet files read as an append-only stream, oldest file first. Later files must hold
    later arrivals, as those of a running feed do; :func:`arrival_log` lays out a table that way."""
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(_stream_path(spark, path))


def arrival_log(spark: SparkSession, table: str, log_path: str, files: int | None = None, together: Sequence[str] = ("series_id",)) -> bool:
    """Write the readings of ``table`` to ``log_path`` in order of ``received_at``: no file holds earlier
    arrivals than the one before. Readings that arrived at one time may be a bulk delivery and take many
    files; those that are also equal in ``together`` share a file. A file stream takes files by
    their modification time, so that is set in the same order. A complete log from an earlier start is
    left as it is. Returns whether the store keeps the times; if not, the stream must take all
    files in one batch."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(log_path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop(f"{log_path}/_SUCCESS")):
        n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.read.parquet(table).repartitionByRange(n, F.col("received_at").asc_nulls_last(), F.xxhash64(*together)).write.mode("overwrite").option("compression", "zstd").parquet(log_path)
    parts = sorted((f for f in fs.listStatus(hadoop(log_path)) if f.getPath().getName().startswith("part-")), key=lambda f: f.getPath().getName())
    times = [f.getModificationTime() for f in parts]
    if times == sorted(set(times)):
        return True
    first = (int(time.time()) - len(parts)) * 1000  # a second apart, since some stores keep whole seconds
    for i, f in enumerate(parts):
        fs.setTimes(f.getPath(), first + 1000 * i, -1)
    return [fs.getFileStatus(f.getPath()).getModificationTime() for f in parts] == [first + 1000 * i for i in range(len(parts))]


def ordered_stream(spark: SparkSession, table: str, out: str, max_files_per_trigger: int = FILES_PER_BATCH, files: int | None = None, together: Sequence[str] = ("series_id",)) -> DataFrame:
    """The readings of ``table`` as a stream in order of arrival, by way of a log under ``out``."""
    keeps_times = arrival_log(spark, table, f"{out}/arrivals", files, together)
    if not keeps_times:
        log.warning("the store at %s keeps no file times; all readings go into one batch", out)
    return reading_stream(spark, f"{out}/arrivals", max_files_per_trigger if keeps_times else None)


def run_load_stream(spark: SparkSession, source_path: str, out: str, max_files_per_trigger: int = FILES_PER_BATCH, files: int | None = None) -> str:
    """Stream a load reading table into ``out/stg_load`` to completion; returns the staging folder."""
    source = ordered_stream(spark, source_path, out, max_files_per_trigger, files)
    q = stream_load_to_staging(source, f"{out}/stg_load", f"{out}/_ckpt_load", counts=f"{out}/batch_counts")
    q.awaitTermination()
    return f"{out}/stg_load"


def stream_load_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load readings streamed into staging with insert-if-absent; the staged rows."""
    out = run_dir(spark, "stream_load")
    staging = run_load_stream(spark, f"{root}/load_readings.parquet", out)
    return spark.read.schema(LOAD_STAGING_SCHEMA).parquet(staging).select("series_id", "ts", "load_mw", "source", "inserted_at", "is_processed")


def stream_weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Weather observations streamed into staging with insert-if-absent; the staged rows."""
    out = run_dir(spark, "stream_weather")
    source = ordered_stream(spark, f"{root}/weather_readings.parquet", out, together=WEATHER_KEYS)
    q = stream_weather_to_staging(source, f"{out}/stg_weather", f"{out}/_ckpt_weather")
    q.awaitTermination()
    return spark.read.schema(WEATHER_STAGING_SCHEMA).parquet(f"{out}/stg_weather").select("station_id", "ts", *WEATHER_MEASURES, "source")


def staging_insert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every row inserted into load staging, emitted once by a stream over the staging table."""
    out = run_dir(spark, "insert_feed")
    staging = run_load_stream(spark, f"{root}/load_readings.parquet", out)
    q = stream_table_feed(spark, staging, LOAD_STAGING_SCHEMA, f"{out}/feed", f"{out}/_ckpt_feed")
    q.awaitTermination()
    return spark.read.schema(LOAD_STAGING_SCHEMA).parquet(f"{out}/feed").select("series_id", "ts", "load_mw", "source")


def live_actuals_feed(spark: SparkSession, root: str, start: str = "2024-12-01 00:00:00") -> DataFrame:
    """Newly staged rows after each series' moving cursor, tagged live_actual."""
    out = run_dir(spark, "live_actuals")
    q = stream_live_actuals(
        ordered_stream(spark, f"{root}/load_readings.parquet", out), f"{out}/stg_load", f"{out}/feed", f"{out}/cursors", f"{out}/_ckpt", start
    )
    q.awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(f"{out}/feed").select("series_id", "ts", "load_mw", "kind")

"""Jobs over landed deliveries: per-feed scans and whole ingests into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import LOAD_MAX_MW, LOAD_MIN_MW, priority
from gridcast.operators.clean import WEATHER_MEASURES, clean_weather
from gridcast.operators.staging import first_per_key
from gridcast.plans.staging import weather_readings
from gridcast.sources.landed import parse_grid_csv, parse_interconnect_csv, parse_report_html, parse_weather_csv
from gridcast.sources.tables import read_table

# Feed priority when the same series and time arrive from several load feeds.
LOAD_FEED_PRIORITY = ("grid_csv", "report_page", "interconnect")


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def _first_by_path(parsed: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    pref = [F.col("path"), F.col("landed_at"), F.col("file_id"), F.col("line_no")]
    return first_per_key(parsed, keys, pref, carry)


def scan_load_csv(spark: SparkSession, root: str) -> DataFrame:
    """Grid CSV deliveries parsed into local hourly readings, one per series and time."""
    return _first_by_path(parse_grid_csv(deliveries(spark, root)), ["series_id", "ts"], ["load_mw", "file_id", "line_no"])


def scan_interconnect_csv(spark: SparkSession, root: str) -> DataFrame:
    """Interconnect CSV deliveries parsed into flow readings, one per series and time."""
    return _first_by_path(parse_interconnect_csv(deliveries(spark, root)), ["series_id", "ts"], ["load_mw", "file_id", "line_no"])


def scan_report_html(spark: SparkSession, root: str) -> DataFrame:
    """At most one net-load reading per landed report page."""
    return parse_report_html(deliveries(spark, root)).select("file_id", "series_id", "ts", "load_mw")


def scan_weather_csv(spark: SparkSession, root: str, charset: str = "ISO-8859-1") -> DataFrame:
    """Station CSV deliveries parsed into hourly observations, one per station and time."""
    parsed = parse_weather_csv(deliveries(spark, root), charset)
    pref = [F.col("landed_at"), F.col("file_id"), F.col("line_no")]
    return first_per_key(parsed, ["station_id", "ts"], pref, [*WEATHER_MEASURES, "file_id"])


def parsed_load_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading parsed from the three load feeds with its feed and landed file."""
    d = deliveries(spark, root)
    cols = ["series_id", "ts", "load_mw", "file_id", "landed_at", "line_no"]
    grid = parse_grid_csv(d).select(*cols, F.lit("grid_csv").alias("source"))
    page = parse_report_html(d).select("series_id", "ts", "load_mw", "file_id", "landed_at", F.lit(None).cast("int").alias("line_no"), F.lit("report_page").alias("source"))
    inter = parse_interconnect_csv(d).select(*cols, F.lit("interconnect").alias("source"))
    return grid.unionByName(page).unionByName(inter)


def ingested_load(spark: SparkSession, root: str, lo: float = LOAD_MIN_MW, hi: float = LOAD_MAX_MW) -> DataFrame:
    """Staging rows from landed documents with the winning reading's file and line (lineage)."""
    parsed = parsed_load_readings(spark, root).filter(F.col("load_mw").between(lo, hi))
    pref = [priority("source", LOAD_FEED_PRIORITY), F.col("landed_at"), F.col("file_id"), F.col("line_no")]
    return first_per_key(parsed, ["series_id", "ts"], pref, ["load_mw", "source", "file_id", "line_no"])


def ingest_load_files(spark: SparkSession, root: str) -> DataFrame:
    """Whole load ingest from landed documents into staging, first feed by priority winning."""
    return ingested_load(spark, root).select(
        "series_id", "ts", "load_mw", "source", F.localtimestamp().alias("inserted_at"), F.lit(False).alias("is_processed")
    )


def ingest_file_counts(spark: SparkSession, root: str, lo: float = LOAD_MIN_MW, hi: float = LOAD_MAX_MW) -> DataFrame:
    """Per feed: readings parsed, dropped as dirty (out of range) and skipped as duplicates."""
    parsed = parsed_load_readings(spark, root)
    per_feed = parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("parsed"), F.count_if(~F.col("load_mw").between(lo, hi)).alias("dirty")
    )
    kept = ingested_load(spark, root, lo, hi).groupBy("source").agg(F.count(F.lit(1)).alias("inserted"))
    j = per_feed.join(kept, "source", "left").fillna(0, ["inserted"])
    return j.withColumn("skipped", F.col("parsed") - F.col("dirty") - F.col("inserted"))


def ingested_weather(spark: SparkSession, root: str, charset: str = "ISO-8859-1") -> DataFrame:
    return scan_weather_csv(spark, root, charset)


def ingest_weather_files(spark: SparkSession, root: str, charset: str = "ISO-8859-1") -> DataFrame:
    """Whole weather ingest from landed station CSV documents, first delivery winning."""
    return ingested_weather(spark, root, charset).select(
        "station_id", "ts", *WEATHER_MEASURES, F.lit("station_csv").alias("source"), F.localtimestamp().alias("inserted_at")
    )


def ingest_weather_file_counts(spark: SparkSession, root: str, charset: str = "ISO-8859-1") -> DataFrame:
    """Per delivery: observations parsed and skipped because an earlier delivery had the hour."""
    parsed = parse_weather_csv(deliveries(spark, root), charset).groupBy("file_id").agg(F.count(F.lit(1)).alias("parsed"))
    kept = ingested_weather(spark, root, charset).groupBy("file_id").agg(F.count(F.lit(1)).alias("inserted"))
    j = parsed.join(kept, "file_id", "left").fillna(0, ["inserted"])
    return j.withColumn("skipped", F.col("parsed") - F.col("inserted"))


def backfill_station_weather(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2024-12-31", stored: DataFrame | None = None) -> DataFrame:
    """Station hours of the landed files from ``start`` to the end of the day ``end`` that weather staging
    lacks. ``stored`` holds the staged keys (those of all weather readings when not given); staged hours
    never change. :func:`gridcast.plans.store.run_weather_backfill` appends the rows."""
    first = F.lit(start).cast("date").cast("timestamp_ntz")
    last = F.lit(end).cast("date").cast("timestamp_ntz") + F.expr("INTERVAL '23:59' HOUR TO MINUTE")
    keys = ["station_id", "ts"]
    if stored is None:
        stored = clean_weather(weather_readings(spark, root)).select(*keys)
    missing = scan_weather_csv(spark, root).where(F.col("ts").between(first, last)).join(stored.where(F.col("ts").between(first, last)).select(*keys), keys, "left_anti")
    return missing.select(*keys, *WEATHER_MEASURES, F.lit("station_csv").alias("source"), F.localtimestamp().alias("inserted_at"))

"""Daily refresh of the fact table: only the rows that newly inserted readings change.

A new load reading adds a row and shifts the lags of the rows after it; a new weather hour changes the
load rows at that time. Nothing before the first of these can change, so readings are scanned from the
earliest extraction window on, and some weeks before it for the lags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.sequence import SERIES_ROWS, over_series
from gridcast.operators.clean import WEATHER_MEASURES, clean_load, clean_weather
from gridcast.operators.fact import FACT_COLUMNS, FACT_KEPT_ON_CONFLICT, fact_columns, join_weather
from gridcast.operators.incremental import earliest_start, stored_rows
from gridcast.operators.staging import stage_load, stage_weather, tasks_for
from gridcast.plans.fact import FACT_RULE_CTE, registry
from gridcast.plans.incremental import INCREMENTAL_LOAD_INGEST_SQL, INCREMENTAL_WEATHER_INGEST_SQL, LOAD_AS_OF, WEATHER_AS_OF, load_batch, watermarks, weather_batch
from gridcast.plans.staging import STAGED_LOAD_CTE, STAGED_WEATHER_CTE, load_readings, weather_readings
from gridcast.session import stored_once

LAGS = {"lag_24": 24, "lag_168": 168}
#: Days before the earliest window in which most series have the rows that the longest lag needs. Older
#: readings are scanned only for series that have fewer there.
LOOKBACK_DAYS = 28
REFRESHED = [c for c in FACT_COLUMNS if c not in FACT_KEPT_ON_CONFLICT]

_STORED = "w.status <> 'PENDING' AND r.received_at <= w.updated_at"
DAILY_FACT_REFRESH_SQL = f"""WITH
stored_readings AS (SELECT r.* FROM load_readings r JOIN feed_watermarks w ON w.source_name = r.source WHERE {_STORED}),
stored_observations AS (SELECT r.* FROM weather_readings r JOIN feed_watermarks w ON w.source_name = r.source WHERE {_STORED}),
load_before AS (WITH {STAGED_LOAD_CTE.replace("load_readings", "stored_readings")} SELECT series_id, ts, load_mw FROM staged),
weather_before AS (WITH {STAGED_WEATHER_CTE.replace("weather_readings", "stored_observations")} SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct FROM wstaged),
load_after AS (SELECT * FROM load_before UNION ALL SELECT series_id, ts, load_mw FROM ({INCREMENTAL_LOAD_INGEST_SQL})),
weather_after AS (SELECT * FROM weather_before UNION ALL SELECT station_id, ts, temp_c, windspeed_kmh, precip_mm, humidity_pct FROM ({INCREMENTAL_WEATHER_INGEST_SQL})),
before AS (WITH staged AS (SELECT * FROM load_before), wstaged AS (SELECT * FROM weather_before), {FACT_RULE_CTE} SELECT {", ".join(REFRESHED)} FROM fact),
after AS (WITH staged AS (SELECT * FROM load_after), wstaged AS (SELECT * FROM weather_after), {FACT_RULE_CTE} SELECT {", ".join(REFRESHED)} FROM fact)
SELECT * FROM after EXCEPT SELECT * FROM before"""


def first_changes(inserted: DataFrame, new_weather: DataFrame, series: DataFrame) -> DataFrame:
    """Per series that new readings reach: the time of the first, as ``_first``."""
    reached = new_weather.select("station_id", "ts").join(series.select("series_id", "station_id"), "station_id").select("series_id", "ts")
    return inserted.select("series_id", "ts").union(reached).groupBy("series_id").agg(F.min("ts").alias("_first"))


def changed_facts(stored: DataFrame, inserted: DataFrame, weather: DataFrame, new_weather: DataFrame, series: DataFrame, chunk: int = SERIES_ROWS) -> DataFrame:
    """The fact rows that differ once ``inserted`` load (``series_id, ts, load_mw``) and ``new_weather`` join
    the stored ones, with their new values. Of a series that new readings reach, ``stored`` must hold all
    rows from the first such reading on and as many before it as the longest lag counts."""
    first = first_changes(inserted, new_weather, series)
    load = ["series_id", "ts", "load_mw"]
    kept = stored.select(*load).join(first, "series_id")
    added = inserted.select(*load).join(first, "series_id")
    both = kept.withColumn("_new", F.lit(False)).unionByName(added.withColumn("_new", F.lit(True)))

    def lags(w: Window) -> dict[str, Column]:
        """The lags after the new rows came and, as ``_lag_24`` and so on, before, when only stored rows counted."""
        before = {f"_{name}": F.expr(f"lag(IF(_new, NULL, load_mw), {n}) IGNORE NULLS").over(w) for name, n in LAGS.items()}
        return {**{name: F.lag("load_mw", n).over(w) for name, n in LAGS.items()}, **before}

    rows = over_series(both, ["series_id"], lags, before=max(LAGS.values()), reached=~F.col("_new"), chunk=chunk).where("ts >= _first").drop("_pos")
    fresh = new_weather.where(F.coalesce(*WEATHER_MEASURES).isNotNull()).select("station_id", "ts", F.lit(True).alias("_fresh"))
    joined = join_weather(rows, series, weather.select("station_id", "ts", *WEATHER_MEASURES).unionByName(new_weather.select("station_id", "ts", *WEATHER_MEASURES)))
    joined = joined.join(fresh, ["station_id", "ts"], "left")
    changed = F.col("_new") | F.col("_fresh").isNotNull()
    for name in LAGS:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"_{name}"))
    return fact_columns(joined.where(changed)).select(*REFRESHED)


def daily_fact_refresh(spark: SparkSession, root: str, load_as_of: str = LOAD_AS_OF, weather_as_of: str = WEATHER_AS_OF) -> DataFrame:
    """The fact rows that the daily load and weather runs change, with their new values. Rows that come
    out as they were are left out; :func:`gridcast.plans.store.refresh_fact_table` merges the rest."""
    wm, series = watermarks(spark, root), registry(spark, root)
    start = F.lit(min(earliest_start(wm, load_as_of), earliest_start(wm, weather_as_of))).cast("timestamp_ntz")
    low = start - F.expr(f"INTERVAL {LOOKBACK_DAYS} DAYS")
    readings, observations = load_readings(spark, root), weather_readings(spark, root).where(F.col("ts") >= start)

    since = readings.where(F.col("ts") >= low)
    recent = stored_once(stage_load(stored_rows(clean_load(since), wm), tasks=tasks_for(since.count())), "stored-load")
    inserted = stored_once(load_batch(readings.where(F.col("ts") >= start), wm, load_as_of, recent.select("series_id", "ts")), "inserted-load")
    weather = stored_once(stage_weather(stored_rows(clean_weather(observations), wm)), "stored-weather")
    new_weather = stored_once(weather_batch(observations, wm, weather_as_of, weather.select("station_id", "ts")), "inserted-weather")

    first = first_changes(inserted, new_weather, series)
    history = first.join(recent, "series_id", "left").groupBy("series_id").agg(F.count_if(F.col("ts") < F.col("_first")).alias("_n"))
    short = history.where(F.col("_n") < max(LAGS.values())).select("series_id")
    older = stage_load(stored_rows(clean_load(readings.where(F.col("ts") < low).join(short, "series_id", "left_semi")), wm))
    return changed_facts(recent.unionByName(older), inserted, weather, new_weather, series)

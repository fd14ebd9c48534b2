"""Staging: one row per key from many landed readings, chosen by a fixed preference.

The winner of a key is the minimum of a struct of preference fields, a grouped aggregate that sorts its
rows. Readings are dealt out by series and day first, so they are sorted once, in tasks of bounded size,
and neighbouring readings travel together, which packs them closely. A long series costs no more than
others, since its days go to many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import nulls_last, priority
from gridcast.operators.clean import WEATHER_MEASURES

# Load sources in priority order; a key takes its value from the first source listed.
LOAD_SOURCE_PRIORITY = ("grid_csv", "report_page", "interconnect", "manual")

# Weather sources in priority order, used after arrival time.
WEATHER_SOURCE_PRIORITY = ("station_csv", "daily_feed")

#: Readings that a task sorts at a time.
TASK_ROWS = 1_000_000
#: Up to so many tasks, Spark chooses their number itself.
FEW_TASKS = 8


def tasks_for(rows: int) -> int | None:
    """Tasks to deal ``rows`` readings out to, so that none grows with the table; None leaves it to Spark."""
    tasks = -(-rows // TASK_ROWS)
    return tasks if tasks > FEW_TASKS else None


def by_day(df: DataFrame, key: str, tasks: int | None = None, ts: str = "ts") -> DataFrame:
    """``df`` dealt out by ``key`` and the day of ``ts``, which is added as ``_day``."""
    return df.withColumn("_day", F.to_date(ts)).repartition(*([tasks] if tasks else []), key, "_day")


def first_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """For each key, the row with the smallest ``preference`` tuple; returns keys and ``carry``."""
    pick = F.min(F.struct(*preference, *[F.col(c).alias(f"_v_{c}") for c in carry])).alias("_w")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_w._v_{c}").alias(c) for c in carry])


def load_preference(source_priority: Sequence[str] = LOAD_SOURCE_PRIORITY) -> list[Column]:
    """Source priority, then earliest arrival, then landed file and line (NULLs last), then smaller load."""
    return [
        priority("source", tuple(source_priority)).alias("p_source"),
        *nulls_last("received_at", "p_received"),
        *nulls_last("file_path", "p_path"),
        *nulls_last("row_num", "p_row"),
        F.col("load_mw").alias("p_load"),
    ]


def stage_load(clean: DataFrame, source_priority: Sequence[str] = LOAD_SOURCE_PRIORITY, extra: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One row per (series_id, ts) from clean readings, the preferred reading winning."""
    dealt = by_day(clean, "series_id", tasks)
    return first_per_key(dealt, ["series_id", "_day", "ts"], load_preference(source_priority), ["load_mw", "source", *extra]).drop("_day")


def stage_load_by_station(clean: DataFrame, registry: DataFrame, tasks: int | None = None) -> DataFrame:
    """:func:`stage_load` dealt out by the series' station and day, which rows keep as ``station_id`` and
    ``_day``, so that the station's weather joins them without another shuffle."""
    placed = clean.join(registry.select("series_id", "station_id"), "series_id", "left")
    return first_per_key(by_day(placed, "station_id", tasks), ["station_id", "_day", "series_id", "ts"], load_preference(), ["load_mw"])


def weather_preference(source_priority: Sequence[str] = WEATHER_SOURCE_PRIORITY) -> list[Column]:
    """Earliest arrival, then source priority, then the smallest measures in order (NULLs last)."""
    out = [*nulls_last("received_at", "p_received"), priority("source", tuple(source_priority)).alias("p_source")]
    for m in WEATHER_MEASURES:
        out += nulls_last(m, f"p_{m}")
    return out


def stage_weather(clean: DataFrame, source_priority: Sequence[str] = WEATHER_SOURCE_PRIORITY, tasks: int | None = None, keep_day: bool = False) -> DataFrame:
    """One row per (station_id, ts) from cleaned observations, the first arrival winning. With ``keep_day``
    rows keep the ``_day`` by which they are dealt out."""
    staged = first_per_key(by_day(clean, "station_id", tasks), ["station_id", "_day", "ts"], weather_preference(source_priority), [*WEATHER_MEASURES, "source"])
    return staged if keep_day else staged.drop("_day")

"""Row-level cleaning of landed load and weather readings (no deduplication here)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import LOAD_MAX_MW, LOAD_MIN_MW, is_valid_load, nan_to_null

WEATHER_MEASURES = ("temp_c", "windspeed_kmh", "precip_mm", "humidity_pct")


def clean_load(readings: DataFrame, lo: float = LOAD_MIN_MW, hi: float = LOAD_MAX_MW) -> DataFrame:
    """Readings with a time and a usable load: present, not NaN, within [lo, hi].

    Repeated rows stay repeated; all input columns are kept (later steps order by the landed
    file and line) and ``is_processed`` is stamped false."""
    return readings.filter(F.col("ts").isNotNull() & is_valid_load("load_mw", lo, hi)).withColumn(
        "is_processed", F.lit(False)
    )


def clean_weather(readings: DataFrame) -> DataFrame:
    """Observations with a time; NaN measures become NULL; no range check (sentinels stay)."""
    return readings.filter(F.col("ts").isNotNull()).withColumns({m: nan_to_null(m) for m in WEATHER_MEASURES})

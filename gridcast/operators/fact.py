"""The hourly fact table: staged load with its station's weather, lags, calendar parts and flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import HOUR_US, calendar_parts, cdd_flag, hdd_flag, hour_floor, microseconds, windchill
from gridcast.functions.sequence import SERIES_ROWS, lag_rows, over_series
from gridcast.operators.clean import WEATHER_MEASURES
from gridcast.operators.staging import by_day

# Columns of the fact table in stored order.
FACT_COLUMNS = (
    "series_id", "ts", "load_mw", "temp_c", "windspeed_kmh", "precip_mm", "humidity_pct",
    "lag_24", "lag_168", "hour", "day_of_week", "month", "hdd_flag", "cdd_flag",
    "windchill", "temp_squared", "is_holiday", "commercial_area_pct", "industrial_area_pct",
)

# Columns the fact upsert keeps from the stored row when a key already exists.
FACT_KEPT_ON_CONFLICT = ("is_holiday", "commercial_area_pct", "industrial_area_pct")


def join_weather(staged: DataFrame, registry: DataFrame, weather: DataFrame, floor_to_hour: bool = False, tasks: int | None = None) -> DataFrame:
    """Left-join each load row to its series' station and that station's weather at the same ts.

    Both sides are dealt out to ``tasks`` by station and day, so that a series' hours stay together, which
    packs them closely; the time is compared with the few hours of that day. A side that has its ``_day``
    is dealt out alike already. The registry grows with the number of series, so it is not hinted for
    broadcast; adaptive execution broadcasts it at run time only when its measured size is small."""
    placed = "_day" in staged.columns
    load = staged if placed else staged.join(registry.select("series_id", "station_id"), "series_id", "left")
    load = load.withColumn("_at", hour_floor("ts") if floor_to_hour else F.col("ts"))
    load = load if placed else by_day(load, "station_id", tasks, "_at")
    dealt = weather if "_day" in weather.columns else by_day(weather, "station_id", tasks)
    w = dealt.select(F.col("station_id").alias("_station"), F.col("_day").alias("_wday"), F.col("ts").alias("_wts"), *WEATHER_MEASURES)
    same_day = (F.col("station_id") == F.col("_station")) & (F.col("_day") == F.col("_wday"))
    joined = load.join(w, same_day & F.col("_at").between(F.col("_wts"), F.col("_wts")), "left")
    return joined.drop("_at", "_day", "_station", "_wday", "_wts")


def time_lags(df: DataFrame, keys: list[str], value: str, lags: dict[str, int], chunk: int = SERIES_ROWS) -> DataFrame:
    """Value of the same group exactly so many hours earlier, up to 28 days, NULL where there is no such
    row. ``ts`` must be unique within a group; rows with a NULL key find nothing."""
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])

    def columns(w: Window) -> dict[str, Column]:
        timed = w.orderBy(microseconds("ts"))
        return {name: F.when(known, F.max(value).over(timed.rangeBetween(-n * HOUR_US, -n * HOUR_US))) for name, n in lags.items()}

    return over_series(df, keys, columns, month_before=True, chunk=chunk).drop("_pos")


def computed_columns(prefix: str = "") -> dict[str, Column]:
    """Calendar parts, degree flags and weather terms from the time and the measures, whose names start with
    ``prefix``, and the values of hand-set columns in a new row."""
    t = F.col(f"{prefix}temp_c")
    return {
        **calendar_parts("ts"),
        "hdd_flag": hdd_flag(t),
        "cdd_flag": cdd_flag(t),
        "windchill": windchill(t, f"{prefix}windspeed_kmh"),
        "temp_squared": t * t,
        "is_holiday": F.lit(False),
        "commercial_area_pct": F.lit(None).cast("double"),
        "industrial_area_pct": F.lit(None).cast("double"),
    }


def fact_columns(df: DataFrame) -> DataFrame:
    """Fact rows from rows that already carry lags and weather."""
    return df.withColumns(computed_columns()).select(*FACT_COLUMNS)


def measured_rows(staged: DataFrame, registry: DataFrame, weather: DataFrame, lags: bool = True, tasks: int | None = None) -> DataFrame:
    """Load, lags and weather of every staged key, lags counted in rows of the series.

    With ``lags=False`` the two lag columns are left NULL and the positional pass they need is
    skipped (model features do not use them)."""
    load = staged.select("series_id", "ts", "load_mw")
    if lags:
        load = lag_rows(load, ["series_id"], "load_mw", {"lag_24": 24, "lag_168": 168}).drop("_pos")
    else:
        load = load.withColumns({"lag_24": F.lit(None).cast("double"), "lag_168": F.lit(None).cast("double")})
    return join_weather(load, registry, weather, tasks=tasks).drop("station_id")


def build_fact(staged: DataFrame, registry: DataFrame, weather: DataFrame, lags: bool = True, tasks: int | None = None) -> DataFrame:
    """Fact rows for every staged key: :func:`measured_rows` with all that is computed from them."""
    return fact_columns(measured_rows(staged, registry, weather, lags, tasks))


def upsert_fact(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge freshly computed fact rows into the stored table by (series_id, ts).

    New keys are inserted; existing keys take every computed column from ``fresh`` but keep
    their stored holiday flag and area percentages; stored keys absent from ``fresh`` stay.
    A presence flag decides, not ``coalesce``, so a fresh NULL replaces a stored value. ``fresh`` may be
    :func:`measured_rows`: what is computed from them is then added after the join and never shuffled."""
    keys = ["series_id", "ts"]
    s = stored.select(*keys, F.lit(True).alias("_s"), *[F.col(c).alias(f"_s_{c}") for c in FACT_COLUMNS if c not in keys])
    f = fresh.select(*keys, F.lit(True).alias("_f"), *[F.col(c).alias(f"_f_{c}") for c in FACT_COLUMNS if c in fresh.columns and c not in keys])
    new = {**computed_columns("_f_"), **{c: F.col(f"_f_{c}") for c in fresh.columns if c in FACT_COLUMNS and c not in keys}}
    j = s.join(f, keys, "full_outer")
    cols = []
    for c in FACT_COLUMNS:
        if c in keys:
            cols.append(F.col(c))
        elif c in FACT_KEPT_ON_CONFLICT:
            cols.append(F.when(F.col("_s").isNotNull(), F.col(f"_s_{c}")).otherwise(new[c]).alias(c))
        else:
            cols.append(F.when(F.col("_f").isNotNull(), new[c]).otherwise(F.col(f"_s_{c}")).alias(c))
    return j.select(*cols)

"""Listings and summaries of staged actual load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import end_of_day_if_date, round2, start_of_day_if_date
from gridcast.plans.sqlfrag import round2_sql
from gridcast.plans.staging import STAGED_LOAD_CTE, staged_load

# The listing's default and largest page sizes.
DEFAULT_LIMIT = 1000
MAX_LIMIT = 10000

LOAD_SUMMARY_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, count(*) AS rows, {round2_sql('min(load_mw)')} AS min_load_mw, {round2_sql('max(load_mw)')} AS max_load_mw,
       {round2_sql('avg(load_mw)')} AS avg_load_mw
FROM staged WHERE ts >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY series_id"""

RECENT_ACTUALS_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, ts, load_mw, source FROM staged
WHERE ts BETWEEN TIMESTAMP '2024-12-25 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
ORDER BY ts DESC, series_id ASC LIMIT 10000"""

LATEST_ACTUAL_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, ts, load_mw, source FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM staged) WHERE rn = 1"""

LOAD_IN_RANGE_SQL = f"""WITH {STAGED_LOAD_CTE}
SELECT series_id, ts, load_mw, source FROM staged
WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' AND ts <= TIMESTAMP '2024-06-30 23:59:59.999999'"""


def load_summary(spark: SparkSession, root: str, days: int = 30, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Count, minimum, maximum and mean load per series since ``as_of - days`` (no upper bound)."""
    if not 1 <= days <= 365:
        raise ValueError("days must be between 1 and 365")
    lo = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        staged_load(spark, root)
        .filter(F.col("ts") >= lo)
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            round2(F.min("load_mw")).alias("min_load_mw"),
            round2(F.max("load_mw")).alias("max_load_mw"),
            round2(F.avg("load_mw")).alias("avg_load_mw"),
        )
    )


def recent_actuals(
    spark: SparkSession,
    root: str,
    end: str = "2025-01-01 00:00:00",
    start: str | None = None,
    limit: int = MAX_LIMIT,
) -> DataFrame:
    """Staged readings in [start, end], newest first, top ``limit`` (at most 10,000);
    ``start`` defaults to seven days before ``end``."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    e = end_of_day_if_date(end)
    s = start_of_day_if_date(start) if start else e - F.expr("INTERVAL 7 DAYS")
    return (
        staged_load(spark, root)
        .filter((F.col("ts") >= s) & (F.col("ts") <= e))
        .orderBy(F.col("ts").desc(), F.col("series_id").asc())
        .limit(limit)
        .select("series_id", "ts", "load_mw", "source")
    )


def latest_actual_rows(staged: DataFrame) -> DataFrame:
    """The newest staged reading of each series (grouped maximum, no whole-series sort)."""
    return staged.groupBy("series_id").agg(F.max(F.struct("ts", "load_mw", "source")).alias("r")).select(
        "series_id", "r.ts", "r.load_mw", "r.source"
    )


def latest_actual(spark: SparkSession, root: str) -> DataFrame:
    """The newest staged reading of each series."""
    return latest_actual_rows(staged_load(spark, root))


def load_in_range(spark: SparkSession, root: str, start: str = "2024-06-01 00:00:00", end: str = "2024-06-30") -> DataFrame:
    """Staged load between two inclusive bounds; a date-only end means the end of that day."""
    s, e = start_of_day_if_date(start), end_of_day_if_date(end)
    return staged_load(spark, root).filter((F.col("ts") >= s) & (F.col("ts") <= e)).select("series_id", "ts", "load_mw", "source")

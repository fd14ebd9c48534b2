"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "load_readings",
    "weather_readings",
    "landed_files",
    "forecasts",
    "load_series",
    "zones",
    "holidays",
    "feed_watermarks",
)

# Tables whose size is fixed (a handful of rows whatever the data volume); only these
# are broadcast explicitly. Everything else is left to adaptive execution's size check.
FIXED_TABLES = ("zones", "holidays", "feed_watermarks")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

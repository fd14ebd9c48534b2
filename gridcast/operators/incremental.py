"""Incremental extraction: per-source windows from a watermark table, insert-if-absent
batches, and watermark advancement.

The watermark table has one row per source (a handful of rows), so it is broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.staging import first_per_key

#: Keys that a task compares at a time.
TASK_ROWS = 1_000_000


def window_bounds(as_of: str, start: str | None = None, end: str | None = None) -> tuple[Column, Column]:
    """(start, end) columns of a source's extraction window, evaluated against its watermark.

    Start is the watermark plus one hour, or ``as_of`` minus a day without one; end is the
    last second of the day before ``as_of``. Explicit bounds override both."""
    a = F.lit(as_of).cast("timestamp_ntz")
    ws = F.coalesce(F.col("last_extracted") + F.expr("INTERVAL 1 HOUR"), a - F.expr("INTERVAL 1 DAY"))
    we = F.to_date(a).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    if start is not None:
        ws = F.lit(start).cast("timestamp_ntz")
    if end is not None:
        we = F.lit(end).cast("timestamp_ntz")
    return ws, we


def candidates(clean: DataFrame, watermarks: DataFrame, as_of: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Clean rows that arrived by ``as_of`` and fall in their own source's window."""
    wm = F.broadcast(watermarks.select(F.col("source_name").alias("source"), "last_extracted"))
    ws, we = window_bounds(as_of, start, end)
    a = F.lit(as_of).cast("timestamp_ntz")
    j = clean.join(wm, "source", "left").withColumns({"_ws": ws, "_we": we})
    return j.filter((F.col("received_at") <= a) & (F.col("ts") >= F.col("_ws")) & (F.col("ts") <= F.col("_we"))).drop(
        "_ws", "_we", "last_extracted"
    )


def stored_rows(clean: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Readings already in staging according to the watermarks: rows of a non-pending source that
    arrived no later than that source's last update."""
    wm = F.broadcast(watermarks.filter(F.col("status") != "PENDING").select(F.col("source_name").alias("source"), "updated_at"))
    return clean.join(wm, "source").filter(F.col("received_at") <= F.col("updated_at")).drop("updated_at")


def in_small_tasks(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as its number of ``rows`` asks for, so that a task needs
    no more memory when the table grows."""
    return df.repartition(max(1, -(-rows // task_rows)), *keys)


def met_keys(stored: DataFrame, cand: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Those of ``stored``, which has up to ``rows`` rows, that have a key of ``cand``. Few candidate keys go to
    every task, so that the stored ones are not sorted or shuffled at all; many are dealt out with them."""
    wanted = cand.select(*keys).distinct()
    if cand.count() <= task_rows:
        return stored.select(*keys).join(F.broadcast(wanted), list(keys), "left_semi")
    return in_small_tasks(stored.select(*keys), keys, rows, task_rows).join(wanted, list(keys), "left_semi")


def stored_keys(clean: DataFrame, watermarks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of :func:`stored_rows`."""
    return stored_rows(clean, watermarks).select(*keys).distinct()


def earliest_start(watermarks: DataFrame, as_of: str) -> str:
    """The earliest time at which the window of any source begins. One small value, so that scans of the
    readings can be pruned by it."""
    start, _ = window_bounds(as_of)
    day_before = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 1 DAY")  # of sources without a watermark
    return watermarks.select(F.least(F.min(start), day_before).cast("string")).first()[0] or as_of


def new_rows(
    cand: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    choose: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Candidate keys that staging lacks, one row each chosen by ``choose``."""
    fresh = cand.join(stored, list(keys), "left_anti")
    return choose(fresh)


def advance(watermarks: DataFrame, inserted: DataFrame, as_of: str, status: str = "OK") -> DataFrame:
    """Move each source's cursor to the greatest inserted ts, never backwards.

    Sources with inserted rows get status ``status``, their inserted count and ``as_of`` as the
    update time; sources without inserted rows keep their stored row unchanged."""
    batch = inserted.groupBy(F.col("source").alias("source_name")).agg(
        F.max("ts").alias("_max"), F.count(F.lit(1)).alias("_n")
    )
    j = watermarks.join(batch, "source_name", "full_outer")
    moved = F.col("_n").isNotNull() & (F.col("_n") > 0)
    a = F.lit(as_of).cast("timestamp_ntz")
    return j.select(
        "source_name",
        F.when(moved, F.greatest(F.col("last_extracted"), F.col("_max"))).otherwise(F.col("last_extracted")).alias("last_extracted"),
        F.when(moved, F.col("_n")).otherwise(F.col("rows_inserted")).cast("long").alias("rows_inserted"),
        F.when(moved, F.lit(status)).otherwise(F.col("status")).alias("status"),
        F.when(moved, a).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def choose_first(keys: Sequence[str], preference: Sequence[Column], carry: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda df: first_per_key(df, keys, preference, carry)

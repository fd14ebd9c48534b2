"""Row-ordered window work that stays balanced when one series holds a large share of rows.

A plain ``Window.partitionBy(series).orderBy(ts)`` sends a whole series to one task. Here a
series is numbered in two levels instead: rows are ranked inside (series, day) buckets, and each
bucket's offset is the running row count of the buckets before it, computed on the small
per-bucket count table. With that 0-based position, row-frame windows (lags, leads, trailing
means) run over fixed-size chunks of positions, each chunk carrying copies of the few
neighbouring rows ("halo") that its frames reach into. No task ever holds more than one bucket
or one chunk, however long or hot a series is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import stored_by_key, stored_once

CHUNK_ROWS = 8192
#: Rows of a series from which :func:`over_series` deals them to several tasks.
SERIES_ROWS = 32768


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("ts",),
    bucket_col: str | None = None,
    out: str = "_pos",
) -> DataFrame:
    """Add the 0-based position of each row within its ``keys`` group in ``order``.

    ``order`` must be unique within a group (a staged series has one row per ts). Buckets are
    the calendar day of the first order column unless ``bucket_col`` names another column whose
    order agrees with ``order``."""
    keys = list(keys)
    first = order[0]
    bcol = F.col(bucket_col) if bucket_col else F.to_date(F.col(first)).cast("timestamp_ntz")
    d = df.withColumn("_bucket", bcol)
    ranked = d.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order]))
    )
    counts = d.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranked.join(offsets, [*keys, "_bucket"])
        .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_rn", "_off")
    )


def over_chunks(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    columns: Callable[[Window], dict[str, Column]],
    before: int = 0,
    after: int = 0,
    chunk: int = CHUNK_ROWS,
) -> DataFrame:
    """Evaluate row-frame window columns per group over chunks of positions.

    ``columns(w)`` returns new columns built on ``w``, a window ordered by position within one
    chunk. Frames may look at most ``before`` rows back and ``after`` rows ahead; those rows are
    copied into the chunk as halo and dropped again afterwards, so results equal an unchunked
    window over the whole group."""
    if before > chunk or after > chunk:
        raise ValueError("halo larger than a chunk")
    keys = list(keys)
    p = F.col(pos)
    home = F.floor(p / F.lit(chunk)).cast("long")
    offset = p - home * F.lit(chunk)
    copies = F.filter(
        F.array(
            F.struct(home.alias("c"), F.lit(True).alias("home"), F.lit(True).alias("keep")),
            F.struct((home + 1).alias("c"), F.lit(False).alias("home"), ((F.lit(before) > 0) & (offset >= F.lit(chunk - before))).alias("keep")),
            F.struct((home - 1).alias("c"), F.lit(False).alias("home"), ((F.lit(after) > 0) & (offset < F.lit(after)) & (home > 0)).alias("keep")),
        ),
        lambda s: s["keep"],
    )
    exploded = df.withColumn("_copy", F.explode(copies)).withColumn("_chunk", F.col("_copy.c")).withColumn("_home", F.col("_copy.home")).drop("_copy")
    w = Window.partitionBy(*keys, "_chunk").orderBy(pos)
    new_cols = columns(w)
    return exploded.withColumns(new_cols).filter(F.col("_home")).drop("_chunk", "_home")


def month_chunks(months: DataFrame, keys: Sequence[str], chunk: int, before: int = 0, after: int = 0, month_before: bool = False) -> DataFrame:
    """For :func:`over_series`: the chunk that owns each month, as ``_own``, and all that need its rows, as
    ``_chunks``, from the rows ``_n`` of each group and ``_month``. Months that only the first chunk needs
    are left out. Chunks are numbered without gaps, however many rows a month has, so that a month is
    copied only to chunks that own another. With ``_reached``, ``before`` counts these rows of a month only."""
    group = Window.partitionBy(*keys)
    months = months.withColumn("_end", F.sum("_n").over(group.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)))
    months = months.withColumn("_start", F.col("_end") - F.col("_n"))
    months = months.withColumn("_own", F.dense_rank().over(group.orderBy(F.floor(F.col("_start") / chunk))).cast("long") - 1)
    reached = F.col("_reached" if "_reached" in months.columns else "_n")
    months = months.withColumn("_from", F.sum(reached).over(group.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)) - reached)
    low = high = F.col("_own")
    if after:  # the months before look ahead into this one
        months = months.withColumn("_low", F.min("_own").over(group.orderBy("_end").rangeBetween(1 - after, 0)))
        low = F.coalesce(F.lag("_low").over(group.orderBy("_month")), low)
    if before:
        months = months.withColumn("_high", F.max("_own").over(group.orderBy("_from").rangeBetween(0, before - 1)))
        high = F.coalesce(F.lead("_high").over(group.orderBy("_month")), high)
    if month_before:
        following = F.lead(F.struct("_month", "_own")).over(group.orderBy("_month"))
        high = F.greatest(high, F.when(following["_month"] == F.col("_month") + 1, following["_own"]))
    return months.select(*keys, "_month", "_start", "_own", F.sequence(low, high).alias("_chunks")).where(F.element_at("_chunks", -1) > 0)


def over_series(
    df: DataFrame,
    keys: Sequence[str],
    columns: Callable[[Window], dict[str, Column]],
    before: int = 0,
    after: int = 0,
    order: Sequence[str] = ("ts",),
    counted: DataFrame | None = None,
    chunk: int = SERIES_ROWS,
    out: str = "_pos",
    month_before: bool = False,
    tasks: int | None = None,
    reached: Column | None = None,
) -> DataFrame:
    """Row-frame window columns per group, and the 0-based position of each row as ``out``, in one
    shuffle of the rows.

    Rows per group and month are counted first; ``counted`` may name a cheaper table with the same keys
    and times. Whole months make up a chunk of about ``chunk`` rows, and the months that the frames
    reach into (``before`` rows back, ``after`` ahead) are copied to it; with ``month_before`` frames may
    also reach 28 days back in time, whatever number of rows that is. Only the months of groups longer
    than a chunk are listed in a table that goes to every task. ``order`` must be unique within a group.

    ``before`` counts only rows where ``reached``, if given, is true, for frames that skip the others.
    For a result that is read more than once, ``tasks`` stores the rows as they are dealt out to so many
    tasks. The new columns, which take far more room than the rows, are then made at each reading."""
    keys = list(keys)
    month = F.year(order[0]) * 12 + F.month(order[0])
    months = (df if counted is None else counted).groupBy(*keys, month.alias("_month")).agg(F.count("*").alias("_n"), *([] if reached is None else [F.count_if(reached).alias("_reached")]))
    months = month_chunks(months, keys, chunk, before, after, month_before)

    rows = df.withColumn("_month", month).join(F.broadcast(months), [*keys, "_month"], "left").drop("_month")
    rows = rows.withColumn("_chunk", F.explode(F.coalesce("_chunks", F.array(F.lit(0).cast("long"))))).drop("_chunks")
    if tasks:
        rows = stored_by_key(rows, [*keys, "_chunk"], order, tasks, "series-rows")
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    first = F.first(F.coalesce("_start", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumns({**columns(w), out: first + F.row_number().over(w) - 1})
    return found.where(F.coalesce("_own", F.lit(0)) == F.col("_chunk")).drop("_start", "_own", "_chunk")


def lag_rows(df: DataFrame, keys: Sequence[str], value: str, lags: dict[str, int], order: Sequence[str] = ("ts",), leads: dict[str, int] | None = None) -> DataFrame:
    """Values ``n`` rows earlier (``lags``) or later (``leads``) in each group, NULL when absent."""
    leads = leads or {}

    def cols(w: Window) -> dict[str, Column]:
        out = {name: F.lag(value, n).over(w) for name, n in lags.items()}
        out.update({name: F.lead(value, n).over(w) for name, n in leads.items()})
        return out

    return over_series(df, keys, cols, before=max(lags.values(), default=0), after=max(leads.values(), default=0), order=order)


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str = "_max_before",
) -> DataFrame:
    """For each row, the maximum ``value`` over rows of its group with a strictly smaller
    ``order`` (NULL if none), without sorting a whole group in one task.

    Rows are first reduced to one per (group, order). The running maximum is taken inside
    (group, day) buckets and across the small per-bucket table, then the two are combined."""
    keys = list(keys)
    per_step = df.groupBy(*keys, order).agg(F.max(value).alias("_step_max"))
    per_step = per_step.withColumn("_bucket", F.to_date(F.col(order)).cast("timestamp_ntz"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    per_step = per_step.withColumn("_in", F.max("_step_max").over(inside))
    buckets = per_step.groupBy(*keys, "_bucket").agg(F.max("_step_max").alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, "_bucket", F.max("_bmax").over(earlier).alias("_prev"))
    steps = per_step.join(buckets, [*keys, "_bucket"]).select(*keys, order, F.greatest("_in", "_prev").alias(out))
    return df.join(steps, [*keys, order])


def numbered(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """``df`` with the place of each row in the whole table, from 1 on without gaps, in ascending
    ``order`` (which must be unique).

    Rows are dealt out by ranges of ``order`` and stored, each with its number inside its range; a small
    table with the rows of each range gives what lies before it. No task sees more than one range."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    rows = stored_once(rows, "numbered").withColumn("_range", F.shiftrightunsigned("_id", 33))  # the id's upper bits name the partition
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_n"))  # one row per shuffle partition
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(before), "_range").withColumn(out, place).drop("_id", "_range", "_before")

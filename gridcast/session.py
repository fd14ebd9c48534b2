"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gridcast", driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session zone (all stored times are
    naive wall-clock times), adaptive execution with skew-join splitting, and no web UI."""
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts live here so that a lost
    executor or a restarted job finds them again. Only a local session without the setting gets
    a temporary folder of its own."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/gridcast/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, for plans that use it more than once:
    Spark would otherwise compute it again for each use that needs other columns."""
    return stored_at(df, run_dir(df.sparkSession, name))


def stored_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], tasks: int, name: str) -> DataFrame:
    """:func:`stored_once` with all rows of a key in one of ``tasks`` files, so that windows and joins over
    ``keys`` read them without a shuffle, however often."""
    spark, table = df.sparkSession, f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    writer = df.repartition(tasks, *keys).write.format("parquet").option("compression", "zstd").bucketBy(tasks, *keys).sortBy(*order)
    writer.option("path", run_dir(spark, name)).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # takes back the name only; the files stay
    return found


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, closely packed, and read back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session without that setting
    gets a temporary folder of its own, since there all tasks run on one machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that it is computed once and
    outlives the executors that made it."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/gridcast-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def set_aside(df: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but the ``used`` ones renamed to ``_0``, ``_1`` and so on, so that
    they can't clash with columns that a job adds, and the columns that give them back."""
    others = {c: f"_{i}" for i, c in enumerate(c for c in df.columns if c not in used)}
    return df.select(*used, *[F.col(f"`{c}`").alias(new) for c, new in others.items()]), [F.col(new).alias(c) for c, new in others.items()]

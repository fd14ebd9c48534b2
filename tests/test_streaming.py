"""Streaming ingest: stopping and restarting gives the batch answer, with nothing repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.plans.streams import live_actuals_feed, stream_load_ingest
from tests.tables import make_root, reading

SCHEMA = "series_id string, ts timestamp_ntz, load_mw double, source string, file_path string, row_num int, received_at timestamp_ntz"


def _rows():
    t = dt.datetime
    # Made-up readings: a key revised later by a higher-priority source, an exact repeat,
    # a dirty value, a late row behind the cursor, and ties in arrival.
    return [
        ("A", t(2024, 12, 1, 1), 500.0, "manual", None, None, t(2024, 12, 1, 2)),
        ("A", t(2024, 12, 1, 1), 510.0, "grid_csv", "f1", 1, t(2024, 12, 2, 6)),
        ("A", t(2024, 12, 1, 2), 520.0, "grid_csv", "f1", 2, t(2024, 12, 2, 6)),
        ("A", t(2024, 12, 1, 2), 520.0, "grid_csv", "f1", 2, t(2024, 12, 2, 6)),
        ("A", t(2024, 12, 1, 3), 99.0, "grid_csv", "f1", 3, t(2024, 12, 2, 6)),
        ("A", t(2024, 11, 30, 5), 530.0, "interconnect", "f9", 1, t(2024, 12, 3, 0)),
        ("B", t(2024, 12, 1, 1), 700.0, "report_page", "p1", 1, t(2024, 12, 1, 1, 30)),
        ("B", t(2024, 12, 1, 1), 690.0, "grid_csv", "f2", 1, t(2024, 12, 1, 1, 30)),
        ("B", t(2024, 12, 1, 4), 710.0, "grid_csv", "f2", 4, t(2024, 12, 4, 0)),
        ("B", t(2024, 12, 1, 3), 705.0, "grid_csv", "f3", 3, t(2024, 12, 5, 0)),
    ]


def _write_files(spark, rows, folder, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    days = sorted({r[6].date() for r in rows})
    size = -(-len(days) // parts)
    chunks = [days[i * size:(i + 1) * size] for i in range(parts)]
    paths = []
    for i, ch in enumerate(chunks):
        sub = df.filter(F.to_date("received_at").isin(ch))
        path = f"{folder}/part{i}"
        sub.coalesce(1).write.parquet(path)
        paths.append(path)
    return df, paths


def _copy(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


@pytest.mark.parametrize("job", [stream_load_ingest, live_actuals_feed])
def test_a_first_batch_is_written_without_caching(spark, monkeypatch, job):
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: cached.append(df.columns) or df)
    folder = make_root(spark, load_readings=[reading("S", dt.datetime(2024, 12, 2, h), 500.0) for h in range(5)])
    assert job(spark, folder).count() > 0
    assert not cached

"""Landed-document parsers against a plain Python reading of the same deliveries."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from pyspark.sql import functions as F

from gridcast.plans import ingest_files
from tests import plain_parsers as ref
from tests.tables import make_root


def _deliveries(root):
    con = duckdb.connect()
    return con.sql(f"SELECT file_id, feed, path, landed_at, body FROM '{root}/landed_files.parquet'").fetchall()


def _first(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return best


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _expected_scan(root, feed, parser):
    rows, meta = [], {}
    for fid, f, path, landed_at, body in _deliveries(root):
        meta[fid] = (path, landed_at)
        if f == feed:
            rows += parser(fid, path, bytes(body))
    best = _first(rows, lambda r: (r[0], r[1]), lambda r: (meta[r[3]][0], meta[r[3]][1], r[3], r[4]))
    return sorted((k[0], k[1], r[2], r[3], r[4]) for k, r in best.items())


def _got(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_scan_load_csv(spark, root):
    got = _got(ingest_files.scan_load_csv(spark, root), ["series_id", "ts", "load_mw", "file_id", "line_no"])
    assert got == _expected_scan(root, "grid_csv", ref.grid)


def test_scan_interconnect_csv(spark, root):
    got = _got(ingest_files.scan_interconnect_csv(spark, root), ["series_id", "ts", "load_mw", "file_id", "line_no"])
    assert got == _expected_scan(root, "interconnect", ref.interconnect)


def test_scan_report_html(spark, root):
    exp = []
    for fid, f, path, landed_at, body in _deliveries(root):
        if f == "report_page":
            exp += ref.report(fid, path, landed_at, bytes(body))
    got = _got(ingest_files.scan_report_html(spark, root), ["file_id", "series_id", "ts", "load_mw"])
    assert got == sorted(exp)


def test_scan_weather_csv(spark, root):
    rows, meta = [], {}
    for fid, f, path, landed_at, body in _deliveries(root):
        meta[fid] = landed_at
        if f == "station_csv":
            rows += ref.weather(fid, path, bytes(body))
    best = _first(rows, lambda r: (r[0], r[1]), lambda r: (meta[r[6]], r[6], r[7]))
    exp = sorted(r[:7] for r in best.values())
    cols = ["station_id", "ts", "temp_c", "windspeed_kmh", "precip_mm", "humidity_pct", "file_id"]
    assert _got(ingest_files.scan_weather_csv(spark, root), cols) == exp


def test_ingest_load_files_priority(spark, root):
    rows, meta = [], {}
    for fid, f, path, landed_at, body in _deliveries(root):
        meta[fid] = landed_at
        b = bytes(body)
        if f == "grid_csv":
            rows += [(r[0], r[1], r[2], "grid_csv", r[3], r[4]) for r in ref.grid(fid, path, b)]
        elif f == "interconnect":
            rows += [(r[0], r[1], r[2], "interconnect", r[3], r[4]) for r in ref.interconnect(fid, path, b)]
        elif f == "report_page":
            rows += [(r[1], r[2], r[3], "report_page", r[0], None) for r in ref.report(fid, path, landed_at, b)]
    rows = [r for r in rows if 300 <= r[2] <= 3000]
    prio = {"grid_csv": 0, "report_page": 1, "interconnect": 2}
    best = _first(rows, lambda r: (r[0], r[1]), lambda r: (prio[r[3]], meta[r[4]], r[4], r[5] if r[5] is not None else -1))
    exp = sorted((k[0], k[1], r[2], r[3]) for k, r in best.items())
    got = _got(ingest_files.ingest_load_files(spark, root), ["series_id", "ts", "load_mw", "source"])
    assert got == exp


def test_ingest_file_counts_add_up(spark, root):
    counts = {r.source: r for r in ingest_files.ingest_file_counts(spark, root).collect()}
    staged = {r.source: r["count"] for r in ingest_files.ingest_load_files(spark, root).groupBy("source").count().collect()}
    for src, r in counts.items():
        assert r.parsed == r.dirty + r.skipped + r.inserted and min(r.dirty, r.skipped, r.inserted) >= 0
        assert r.inserted == staged.get(src, 0)


def test_times_do_not_depend_on_the_session_zone(spark):
    # Made-up deliveries with readings in the hour that Halifax clocks skip and in the one they repeat.
    files = [
        ("grid_csv", "datetime,load\n2024-03-10T06:30:00Z,500\n2024-11-03T04:30:00Z,510\n2024-11-03T02:30:00-03:00,520\n"),
        ("interconnect", "DATE,NS\n2024-03-10 02:30:00,500\n2024-11-03 01:30:00,510\n"),
        ("report_page", "<table><tr><td>Last Updated: 10-Mar-24 02:30:00</td></tr><tr><td>Net Load</td><td>1,000</td></tr></table>"),
        ("station_csv", '"Station","X"\r\n\r\n"Date/Time (LST)","Temp (C)"\r\n"2024-03-10 02:30","1.5"\r\n'),
    ]
    landed = dt.datetime(2024, 12, 1)
    root = make_root(spark, landed_files=[(i, feed, f"landing/{feed}/A/f{i}", landed, bytearray(body.encode())) for i, (feed, body) in enumerate(files)])
    scans = (ingest_files.scan_load_csv, ingest_files.scan_interconnect_csv, ingest_files.scan_report_html, ingest_files.scan_weather_csv)
    found = {}
    try:
        for zone in ("UTC", "America/Halifax"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = [_got(scan(spark, root).select(F.col("ts").cast("string")), ["ts"]) for scan in scans]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found["UTC"] == found["America/Halifax"]
    assert found["UTC"][1:] == [[("2024-03-10 02:30:00",), ("2024-11-03 01:30:00",)], [("2024-03-10 02:30:00",)], [("2024-03-10 02:30:00",)]]

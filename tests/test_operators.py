"""Hand-worked cases for the operators (inputs are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.functions.sequence import month_chunks, over_chunks, over_series, with_position
from gridcast.operators.fact import FACT_COLUMNS, fact_columns, join_weather, time_lags, upsert_fact
from gridcast.operators.incremental import met_keys
from gridcast.operators.staging import stage_weather
from gridcast.plans import actuals, fact, forecasts, incremental, profiles, quality, staging, zones
from tests.tables import make_root, reading

T = dt.datetime


def hours(start, n, step=1):
    return [start + dt.timedelta(hours=i * step) for i in range(n)]


def test_clean_load_bounds(spark):
    vals = [299.99, 300.0, 3000.0, 3000.01, float("nan"), None]
    rows = [reading("S", T(2024, 1, 1, i), v, row=i) for i, v in enumerate(vals)]
    root = make_root(spark, load_readings=rows)
    got = sorted(r.load_mw for r in staging.clean_load(spark, root).collect())
    assert got == [300.0, 3000.0]


def test_seed_history_priority_and_laws(spark):
    t = T(2024, 1, 1, 5)
    rows = [
        reading("S", t, 900.0, "interconnect", "i", 1, T(2024, 1, 1, 6)),
        reading("S", t, 910.0, "grid_csv", "g", 2, T(2024, 1, 3)),
        reading("S", t, 920.0, "grid_csv", "g", 1, T(2024, 1, 3)),
        reading("S", t, 920.0, "grid_csv", "g", 1, T(2024, 1, 3)),
        reading("s", t, 930.0, "manual", None, None, T(2024, 1, 2)),
        reading("S", T(2024, 1, 1, 6), 10.0),
    ]
    root = make_root(spark, load_readings=rows)
    got = sorted((r.series_id, r.ts, r.load_mw, r.source) for r in staging.seed_history(spark, root).collect())
    assert got == [("S", t, 920.0, "grid_csv"), ("s", t, 930.0, "manual")]


def test_degree_flags_and_windchill(spark):
    temps = [17.9, 18.0, 22.0, 22.1, None, -4.0]
    winds = [10.0, 10.0, 10.0, 10.0, 10.0, None]
    ts = hours(T(2024, 1, 7, 0), len(temps))
    load = [reading("S", t, 1000.0) for t in ts]
    weather = [("W", t, tc, w, 0.0, 50.0, "station_csv", t) for t, tc, w in zip(ts, temps, winds)]
    reg = [("S", "s", None, "W", "feeder", 1.0)]
    root = make_root(spark, load_readings=load, weather_readings=weather, load_series=reg)
    rows = {r.ts: r for r in fact.build_fact_table(spark, root).collect()}
    assert [rows[t].hdd_flag for t in ts[:5]] == [True, False, False, False, None]
    assert [rows[t].cdd_flag for t in ts[:5]] == [False, False, False, True, None]
    assert rows[ts[5]].windchill == -4.0
    feats = {(r.ts, r.forecast_horizon): r for r in fact.engineer_features(spark, root).collect()}
    assert feats == {}  # six rows have no 24-row target


def test_calendar_sunday(spark):
    t = T(2024, 1, 7, 17)
    ts = [t + dt.timedelta(hours=i) for i in range(30)]
    root = make_root(spark, load_readings=[reading("S", x, 1000.0 + i) for i, x in enumerate(ts)])
    row = [r for r in fact.build_fact_table(spark, root).collect() if r.ts == t][0]
    assert (row.day_of_week, row.hour) == (0, 17)
    f = [r for r in fact.engineer_features(spark, root).collect() if r.ts == t][0]
    assert (f.is_weekend, f.is_peak_hour) == (1, 1)


def test_row_lag_shifts_over_a_gap(spark):
    ts = hours(T(2024, 1, 1), 30)
    del ts[20]
    root = make_root(spark, load_readings=[reading("S", x, float(300 + i)) for i, x in enumerate(ts)])
    last = max(ts)
    rows = {(r.ts, r.mode): r for r in fact.load_lags(spark, root).collect()}
    lagged = rows[(last, "rows")].lag_24
    assert lagged == 300.0 + ts.index(last) - 24
    assert ts[ts.index(last) - 24] == last - dt.timedelta(hours=25)
    assert lagged == 304.0
    assert rows[(last, "time")].lag_24 == 305.0


def test_split_counts(spark):
    ts = hours(T(2024, 1, 1), 1000)
    root = make_root(spark, load_readings=[reading("S", x, 500.0 + (i % 50)) for i, x in enumerate(ts)])
    s = fact.chronological_split(spark, root).filter(F.col("forecast_horizon") == "H1")
    counts = {r.is_test: r["count"] for r in s.groupBy("is_test").count().collect()}
    assert counts == {False: 780, True: 196}
    e = fact.chronological_split(spark, root, embargo=24).filter(F.col("forecast_horizon") == "H1")
    assert e.filter(~F.col("is_test")).count() == 756


def test_gap_and_coverage(spark):
    ts = [T(2024, 1, 1, 0), T(2024, 1, 1, 2), T(2024, 1, 1, 5)]
    root = make_root(spark, load_readings=[reading("S", x, 500.0) for x in ts])
    gaps = [(r.gap_start, r.gap_end, r.gap_hours) for r in quality.gap_report(spark, root).collect()]
    assert gaps == [(T(2024, 1, 1, 2), T(2024, 1, 1, 5), 3.0)]
    day = hours(T(2024, 1, 1), 24)
    root = make_root(spark, load_readings=[reading("S", x, 500.0) for x in day])
    c = quality.coverage_report(spark, root, "2024-01-01 00:00:00", "2024-01-01 23:59:00").first()
    assert c.expected_hours == 23 and round(c.coverage_pct, 1) == 104.3 and c.spine_coverage_pct == 100.0


def test_regression_metrics_example(spark):
    t = T(2024, 1, 1)
    load = [reading("S", t + dt.timedelta(hours=24), 1000.0), reading("S", t + dt.timedelta(hours=25), 2000.0)]
    fc = [
        (1, "S", t, t + dt.timedelta(hours=24), "H1", 1100.0, None, None, "v", t, "linear", True, False, False, True, None),
        (2, "S", t + dt.timedelta(hours=1), t + dt.timedelta(hours=25), "H1", 1900.0, None, None, "v", t, "linear", True, False, False, True, None),
    ]
    root = make_root(spark, load_readings=load, forecasts=fc)
    m = forecasts.regression_metrics(spark, root).first()
    assert m.rmse == pytest.approx(100.0) and m.mae == pytest.approx(100.0)
    assert m.si_pct == pytest.approx(100 * 100 / 1500) and m.r2 == pytest.approx(0.96) and m.rsq == pytest.approx(1.0)


def test_allocate_five_zones(spark):
    t = T(2024, 6, 1, 12)
    zs = [(i, f"z{i}", f"Z{i}", 10, 1.0, 1.0, ("Polygon", [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]])) for i in range(5)]
    fc = [(1, "SYS-NET", t, t + dt.timedelta(hours=24), "H1", 1000.0, 5.0, 1.0, "v", t, "xgboost", True, False, False, True, None)]
    root = make_root(spark, zones=zs, forecasts=fc, load_readings=[reading("SYS-NET", t, 1100.0)])
    rows = zones.allocate_zones(spark, root).collect()
    assert len(rows) == 5
    assert all((r.predicted_load_mw, r.actual_load_mw, r.residual_mw) == (200.0, 220.0, 20.0) for r in rows)
    assert all((r.load_band, r.residual_band) == ("200_300", "10_25") for r in rows)
    feats = [json.loads(r.feature) for r in zones.zones_to_geojson(spark, root).collect()]
    assert feats[0]["type"] == "Feature" and feats[0]["properties"]["residual_mw"] == 20.0
    assert feats[0]["geometry"]["type"] == "Polygon"


def test_target_status(spark):
    t = T(2024, 6, 1)
    fc = [(i, "S", t, t, "H1", 1.0, rmse, 1.0, "v", t + dt.timedelta(hours=i), "xgboost", True, False, False, True, None)
          for i, rmse in enumerate([50.0, 60.0, 60.1])]
    root = make_root(spark, forecasts=fc)
    from gridcast.functions.columns import target_status

    df = spark.createDataFrame([(50.0,), (60.0,), (60.1,), (None,)], "m double").select(target_status("m", F.lit(50.0)).alias("s"))
    assert [r.s for r in df.collect()] == ["on_target", "near", "below", None]
    assert forecasts.run_performance(spark, root).first().rmse_status == "below"


def test_watermark_does_not_move_for_duplicates(spark):
    t = T(2024, 12, 31, 3)
    load = [reading("S", t, 500.0, "grid_csv", "g", 1, T(2024, 12, 31, 4))]
    wm = [("grid_csv", T(2024, 12, 30, 23), 5, "OK", T(2024, 12, 31, 5))]
    root = make_root(spark, load_readings=load, feed_watermarks=wm)
    assert incremental.incremental_load_ingest(spark, root).count() == 0
    w = incremental.advance_watermarks(spark, root).first()
    assert (w.last_extracted, w.rows_inserted, w.status) == (T(2024, 12, 30, 23), 5, "OK")
    root2 = make_root(spark, load_readings=[reading("S", t, 500.0, "grid_csv", "g", 1, T(2025, 1, 1, 1))], feed_watermarks=wm)
    w2 = incremental.advance_watermarks(spark, root2).first()
    assert (w2.last_extracted, w2.rows_inserted, w2.status, w2.updated_at) == (t, 1, "OK", T(2025, 1, 1, 6))


def test_upsert_fact_keeps_holiday(spark):
    schema = "series_id string, ts timestamp_ntz, load_mw double, temp_c double, windspeed_kmh double, precip_mm double, humidity_pct double, lag_24 double, lag_168 double, hour int, day_of_week int, month int, hdd_flag boolean, cdd_flag boolean, windchill double, temp_squared double, is_holiday boolean, commercial_area_pct double, industrial_area_pct double"
    t = T(2024, 1, 1)
    stored = spark.createDataFrame([("S", t, 500.0, 5.0, 1.0, 0.0, 50.0, None, None, 0, 1, 1, True, False, 5.0, 25.0, True, 10.0, 20.0),
                                    ("S", t + dt.timedelta(hours=1), 510.0, 5.0, 1.0, 0.0, 50.0, None, None, 1, 1, 1, True, False, 5.0, 25.0, False, None, None)], schema)
    fresh = spark.createDataFrame([("S", t, 505.0, None, None, None, None, None, None, 0, 1, 1, None, None, None, None, False, None, None)], schema)
    got = {r.ts: r for r in upsert_fact(stored, fresh).collect()}
    assert got[t].is_holiday is True and got[t].temp_c is None and got[t].load_mw == 505.0 and got[t].commercial_area_pct == 10.0
    assert got[t + dt.timedelta(hours=1)].load_mw == 510.0
    assert list(upsert_fact(stored, fresh).columns) == list(FACT_COLUMNS)


@pytest.mark.parametrize("chunk", [3, 7, 64])
def test_chunked_windows_equal_plain_windows(spark, chunk):
    rng = np.random.default_rng(1)
    rows = []
    for s in ("A", "B", "C"):
        n = int(rng.integers(1, 60))
        for i, t in enumerate(sorted(rng.choice(2000, size=n, replace=False))):
            rows.append((s, T(2024, 1, 1) + dt.timedelta(hours=int(t)), float(rng.normal())))
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, v double")
    pos = with_position(df, ["series_id"], ("ts",))
    got = over_chunks(pos, ["series_id"], "_pos", lambda w: {"l3": F.lag("v", 3).over(w), "n2": F.lead("v", 2).over(w),
                                                               "m": F.avg("v").over(w.rowsBetween(-2, 0))}, before=3, after=2, chunk=chunk)
    w = Window.partitionBy("series_id").orderBy("ts")
    exp = df.select("series_id", "ts", F.lag("v", 3).over(w).alias("l3"), F.lead("v", 2).over(w).alias("n2"), F.avg("v").over(w.rowsBetween(-2, 0)).alias("m"))
    g = sorted(((r.series_id, r.ts, r.l3, r.n2, round(r.m, 9)) for r in got.collect()), key=lambda x: x[:2])
    e = sorted(((r.series_id, r.ts, r.l3, r.n2, round(r.m, 9)) for r in exp.collect()), key=lambda x: x[:2])
    assert g == e


def test_approximate_figures(spark, data_root):
    root = f"{data_root}/sf0.01"
    staged = staging.staged_load(spark, root)
    p = {r.series_id: r for r in profiles.approx_load_percentiles(spark, root).collect()}
    vals = {}
    for r in staged.select("series_id", "load_mw").collect():
        vals.setdefault(r.series_id, []).append(r.load_mw)
    for sid, v in vals.items():
        v = np.array(v)
        for q, name in ((0.01, "p01"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = (v <= getattr(p[sid], name)).sum()
            assert abs(rank - q * len(v)) <= 0.01 * len(v) + 1
    a = profiles.approx_daily_active_series(spark, root)
    exact = staging.clean_load(spark, root).groupBy("source", F.to_date("ts").alias("day")).agg(F.count_distinct("series_id").alias("e"))
    j = a.join(exact, ["source", "day"]).collect()
    ok = sum(abs(r.active_series - r.e) <= 0.05 * r.e for r in j)
    assert ok >= 0.95 * len(j)


def test_holiday_names_and_calendar(spark):
    hol = [(dt.date(2024, 12, 26), "Boxing Day", "x"), (dt.date(2024, 12, 26), " boxing   day ", None), (dt.date(2024, 12, 26), "Storm Day", None)]
    root = make_root(spark, holidays=hol)
    cal = {r.ts: r for r in profiles.date_dimension(spark, root, "2024-12-26 00:00:00", "2024-12-27 00:00:00").collect()}
    assert len(cal) == 25
    assert cal[T(2024, 12, 26, 5)].holiday_name == "Boxing Day; Storm Day" and cal[T(2024, 12, 26, 5)].season == "Winter"
    assert cal[T(2024, 12, 27)].is_holiday is False


def test_load_in_range_date_only_end(spark):
    rows = [reading("S", T(2024, 6, 30, 23, 59, 59), 500.0), reading("S", T(2024, 7, 1), 500.0), reading("S", T(2024, 5, 31, 23), 500.0)]
    root = make_root(spark, load_readings=rows)
    assert [r.ts for r in actuals.load_in_range(spark, root).collect()] == [T(2024, 6, 30, 23, 59, 59)]


def test_invalid_horizon_yields_nothing(spark, data_root):
    assert forecasts.filter_predictions(spark, f"{data_root}/sf0.001", horizon="H9").count() == 0


def test_missing_hours_from_holes(spark):
    d = T(2024, 3, 1)
    rows = [reading("S", d, 500.0), reading("S", d + dt.timedelta(minutes=30), 500.0), reading("S", d + dt.timedelta(hours=3), 500.0),
            reading("U", d + dt.timedelta(hours=1, minutes=15), 500.0), reading("S", d - dt.timedelta(hours=2), 500.0)]
    root = make_root(spark, load_readings=rows)
    got = sorted((r.series_id, r.missing_ts.hour) for r in quality.missing_hours(spark, root, "2024-03-01 00:00:00", "2024-03-01 05:00:00").collect())
    assert got == [("S", 1), ("S", 2), ("S", 4), ("S", 5)] + [("U", h) for h in range(6)]


def test_geojson_zone_file(spark, tmp_path):
    from gridcast.sources.zones import read_geojson_zones, with_zone_key

    # Made-up zone collection; the second feature has no id.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "zn_a", "properties": {"name": "A", "population": 10, "commercial_area_pct": 20.0, "industrial_area_pct": 5.0},
         "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]}},
        {"type": "Feature", "properties": {"name": "B"}, "geometry": {"type": "Polygon", "coordinates": [[[2.0, 2.0], [3.0, 2.0], [2.0, 2.0]]]}},
    ]}
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps(doc))
    z = {r.feature_index: r for r in with_zone_key(read_geojson_zones(spark, str(path))).collect()}
    assert (z[0].zone_key, z[0].zone_name, z[0].population) == ("zn_a", "A", 10)
    assert z[1].zone_key == "zone_1" and z[1].population is None


def test_allocation_without_forecasts_keeps_every_zone(spark):
    zs = [(i, f"z{i}", f"Z{i}", 10, 1.0, 1.0, ("Polygon", [[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]])) for i in range(3)]
    root = make_root(spark, zones=zs)
    rows = zones.allocate_zones(spark, root).collect()
    assert len(rows) == 3 and all(r.predicted_load_mw == 0.0 and r.actual_load_mw is None and r.residual_mw is None for r in rows)


@pytest.mark.parametrize("chunk", [5, 40, 1000])
def test_series_windows_equal_plain_windows_in_one_shuffle(spark, chunk):
    rng = np.random.default_rng(2)
    rows = [(s, T(2024, 1, 1) + dt.timedelta(hours=int(t)), float(rng.normal())) for s, n in (("A", 90), ("B", 7), ("C", 1)) for t in rng.choice(9000, size=n, replace=False)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, v double")

    def columns(w):
        return {"back": F.lag("v", 11).over(w), "ahead": F.lead("v", 9).over(w)}

    got = over_series(df, ["series_id"], columns, before=11, after=9, chunk=chunk)
    w = Window.partitionBy("series_id").orderBy("ts")
    expected = df.withColumns({**columns(w), "_pos": F.row_number().over(w) - 1})
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan and plan.count("Join") == 1


@pytest.mark.parametrize("chunk", [5, 32768])
def test_lags_in_hours_are_found_without_joins(spark, chunk):
    rng = np.random.default_rng(3)
    start = T(2024, 1, 20)
    known = {(s, start + dt.timedelta(minutes=30 * int(t), microseconds=7)): float(v) for s in "AB" for v, t in enumerate(rng.choice(4000, size=900, replace=False))}
    df = spark.createDataFrame([(s, t, v) for (s, t), v in known.items()], "series_id string, ts timestamp_ntz, v double")
    got = time_lags(df, ["series_id"], "v", {"day": 24, "week": 168}, chunk)
    assert {(r.series_id, r.ts): (r.day, r.week) for r in got.collect()} == {(s, t): tuple(known.get((s, t - dt.timedelta(hours=h))) for h in (24, 168)) for s, t in known}
    assert got.count() == len(known)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # the months of long series


@pytest.mark.parametrize("job", [staging.seed_history, staging.stage_weather])
def test_readings_are_dealt_out_before_they_are_sorted(spark, job):
    t = T(2024, 1, 1, 5)
    folder = make_root(spark, load_readings=[reading("S", t, 500.0)], weather_readings=[("W", t, 1.0, 2.0, 0.0, 50.0, "station_csv", t)])
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan.partition("Exchange")[0] and "Sort" not in plan.partition("Exchange")[2]


def test_weather_joins_load_in_one_shuffle_of_each(spark):
    ts = hours(T(2024, 1, 1, 20), 9)
    load = spark.createDataFrame([(s, t, 500.0) for s in ("A", "B", "C") for t in ts], "series_id string, ts timestamp_ntz, load_mw double")
    series = spark.createDataFrame([("A", "V"), ("B", "W"), ("C", None)], "series_id string, station_id string")
    seen = [(w, t, float(i), 1.0, 0.0, 50.0, "station_csv", t) for w in ("V", "W") for i, t in enumerate(ts) if i != 4]
    seen = spark.createDataFrame(seen, "station_id string, ts timestamp_ntz, temp_c double, windspeed_kmh double, precip_mm double, humidity_pct double, source string, received_at timestamp_ntz")
    got = join_weather(load, series, stage_weather(seen, tasks=5, keep_day=True), tasks=5)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(station_id") == 2
    assert {(r.series_id, r.ts): r.temp_c for r in got.collect()} == {(s, t): None if s == "C" or i == 4 else float(i) for s in "ABC" for i, t in enumerate(ts)}
    assert got.count() == len(ts) * 3


def test_upsert_computes_terms_of_measured_rows_after_the_join(spark):
    t = hours(T(2024, 1, 6, 23), 3)
    measured = "series_id string, ts timestamp_ntz, load_mw double, temp_c double, windspeed_kmh double, precip_mm double, humidity_pct double, lag_24 double, lag_168 double"
    stored = fact_columns(spark.createDataFrame([("S", x, 400.0, 30.0, 5.0, 0.0, 50.0, 1.0, 2.0) for x in t[:2]], measured)).withColumn("is_holiday", F.lit(True))
    fresh = spark.createDataFrame([("S", t[1], 500.0, None, 5.0, 0.0, 50.0, None, None), ("S", t[2], 600.0, 10.0, None, 0.0, 50.0, 3.0, 4.0)], measured)
    got = upsert_fact(stored, fresh)
    assert sorted(got.collect()) == sorted(upsert_fact(stored, fact_columns(fresh)).collect())
    assert {r.ts: (r.temp_squared, r.windchill, r.is_holiday) for r in got.collect()} == {t[0]: (900.0, 150.0, True), t[1]: (None, None, True), t[2]: (100.0, 10.0, False)}


def test_months_longer_than_a_chunk_are_copied_only_to_their_neighbours(spark):
    months = spark.createDataFrame([("S", m, 1000) for m in range(6)], "series_id string, _month int, _n long")
    got = {r["_month"]: (r["_own"], r["_chunks"]) for r in month_chunks(months, ["series_id"], chunk=10, before=7, after=7).collect()}
    assert got == {m: (m, [c for c in (m - 1, m, m + 1) if 0 <= c < 6]) for m in range(6)}


def test_windows_over_stored_rows_need_no_shuffle(spark):
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(s, start + dt.timedelta(hours=h), float(h)) for s, n in (("long", 3000), ("short", 40)) for h in range(n)], "series_id string, ts timestamp_ntz, load_mw double")

    def found(**tasks):
        return over_series(rows, ["series_id"], lambda w: {"ago": F.lag("load_mw", 30).over(w), "ahead": F.lead("load_mw", 30).over(w)}, before=30, after=30, chunk=1000, **tasks)

    stored = found(tasks=3)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, found().collect()), key=str)
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()


def test_stored_keys_are_not_shuffled_to_a_few_new_ones(spark):
    stored = spark.range(3000).selectExpr("concat('S', id % 7) AS series_id", "id DIV 7 AS ts", "id AS more")
    cand = spark.createDataFrame([("S1", 5), ("S1", 5), ("S2", 9), ("S9", 9)], "series_id string, ts long")
    few, many = (met_keys(stored, cand, ["series_id", "ts"], 3000, task_rows=n) for n in (1000, 3))
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect())) == [("S1", 5), ("S2", 9)]
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

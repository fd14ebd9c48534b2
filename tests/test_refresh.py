"""The daily fact refresh: sparse series, runs without news, and the merge into the stored facts."""

import datetime as dt

from gridcast.plans import refresh
from tests.compare import diff
from tests.tables import make_root, reading

DAY = dt.timedelta(days=1)
START = dt.datetime(2023, 1, 1)


def test_sparse_series_reach_far_back_for_their_lags(spark):
    # One reading every three days, so the longest lag counts back over more than a year.
    old = [reading("sparse", START + 3 * DAY * i, 400.0 + i) for i in range(230)]
    new = [reading("sparse", dt.datetime(2024, 12, 31, 5), 999.0, received=dt.datetime(2025, 1, 1, 1)), reading("new", dt.datetime(2024, 12, 31, 7), 700.0, received=dt.datetime(2025, 1, 1, 1))]
    weather = [("W", dt.datetime(2024, 12, 30, h), 5.0, 9.0, None, None, "station_csv", dt.datetime(2025, 1, 1, 2)) for h in range(24)]
    late = reading("calm", dt.datetime(2024, 12, 30, 3), 650.0)  # only its weather is new
    marks = [("grid_csv", dt.datetime(2024, 12, 30, 12), 5, "OK", dt.datetime(2024, 12, 31)), ("station_csv", dt.datetime(2024, 12, 29), 5, "OK", dt.datetime(2024, 12, 30))]
    root = make_root(spark, load_readings=[*old, *new, late], weather_readings=weather, feed_watermarks=marks, load_series=[("calm", "c", None, "W", "feeder", None), ("sparse", "s", None, None, "feeder", None)])
    changed = refresh.daily_fact_refresh(spark, root)
    assert diff(changed, refresh.DAILY_FACT_REFRESH_SQL, root) is None
    assert {(r.series_id, r.lag_168, r.temp_c) for r in changed.collect()} == {("sparse", 462.0, None), ("new", None, None), ("calm", None, 5.0)}

    done = [(s, dt.datetime(2024, 12, 31, 23), 5, "OK", dt.datetime(2025, 1, 1, 6)) for s in ("grid_csv", "station_csv")]
    again = make_root(spark, load_readings=[*old, *new, late], weather_readings=weather, feed_watermarks=done)
    assert refresh.daily_fact_refresh(spark, again).count() == 0


def test_lags_before_and_after_new_readings_come_from_one_pass(spark):
    """Long series in several chunks, one of them all new; readings are made up for the test."""
    load, weather = "series_id string, ts timestamp_ntz, load_mw double", "station_id string, ts timestamp_ntz, temp_c double, windspeed_kmh double, precip_mm double, humidity_pct double"
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(4000)]
    new = {h for i, h in enumerate(hours) if i % 5 == 3 or 1500 <= i < 2600}
    stored, added = (spark.createDataFrame([("S", h, float(i)) for i, h in enumerate(hours) if (h in new) == fresh], load) for fresh in (False, True))
    nothing, series = spark.createDataFrame([], weather), spark.createDataFrame([("S", "A")], "series_id string, station_id string")
    got = refresh.changed_facts(stored, added, nothing, nothing, series, chunk=500).select("ts", "lag_24", "lag_168").collect()

    def lags(known):
        return {h: tuple(float(hours.index(known[i - n])) if i >= n else None for n in (24, 168)) for i, h in enumerate(known)}

    before, after = lags([h for h in hours if h not in new]), lags(hours)
    assert sorted(map(tuple, got)) == [(h, *after[h]) for h in hours if h >= min(new) and before.get(h) != after[h]]

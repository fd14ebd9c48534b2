"""Laws of staging checked on generated readings (the readings are made up by Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridcast.operators.clean import clean_load
from gridcast.operators.staging import stage_load
from tests.tables import SCHEMAS

SOURCES = ["grid_csv", "report_page", "interconnect", "manual", "other"]
T0 = dt.datetime(2024, 1, 1)

reading = st.tuples(
    st.sampled_from(["A", "B", "a"]),
    st.integers(0, 5).map(lambda h: T0 + dt.timedelta(hours=h)),
    st.one_of(st.none(), st.floats(250, 3100), st.sampled_from([300.0, 3000.0, 299.99, 3000.01, float("nan")])),
    st.sampled_from(SOURCES),
    st.one_of(st.none(), st.sampled_from(["f1", "f2"])),
    st.one_of(st.none(), st.integers(1, 3)),
    st.integers(0, 3).map(lambda d: T0 + dt.timedelta(days=1 + d)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def staged(spark, rows, parts=1):
    df = spark.createDataFrame(rows, SCHEMAS["load_readings"]).repartition(parts)
    return sorted(tuple(r) for r in stage_load(clean_load(df)).select("series_id", "ts", "load_mw", "source").collect())


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=25))
def test_repeats_and_partitioning_change_nothing(spark, rows):
    base = staged(spark, rows)
    assert staged(spark, rows + rows, parts=3) == base


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=25))
def test_series_are_independent(spark, rows):
    whole = staged(spark, rows)
    only_a = staged(spark, [r for r in rows if r[0] == "A"])
    assert [r for r in whole if r[0] == "A"] == only_a


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=25))
def test_lower_priority_reading_changes_nothing(spark, rows):
    base = staged(spark, rows)
    extra = [(s, ts, 1000.0, "other", None, None, T0 + dt.timedelta(days=9)) for s, ts, *_ in {(r[0], r[1]) for r in rows}]
    keys = {(r[0], r[1]) for r in base}
    grown = [r for r in staged(spark, rows + extra) if (r[0], r[1]) in keys]
    assert grown == base

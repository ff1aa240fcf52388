"""Cleaning and feature semantics on hand-written rows."""

import datetime as dt
import math

from roadpulse import schema
from roadpulse.operators import cleaning, features
from tests.rows import raw_rows


def _master(spark, rows):
    return features.master_clean(raw_rows(spark, rows))


def test_duplicate_under_new_id_collapses(spark):
    df = cleaning.clean(raw_rows(spark, [{"id": "A-1", "street": "X"}, {"id": "A-2", "street": "Y"}]))
    assert df.count() == 1
    assert df.columns == schema.CLEAN_COLUMNS


def test_dedup_precedes_fill(spark):
    df = cleaning.clean(raw_rows(spark, [{"temperature_f": None}, {"temperature_f": 0.0}]))
    rows = df.collect()
    assert len(rows) == 2 and all(r["temperature_f"] == 0.0 for r in rows)


def test_nan_equals_nan_in_distinct(spark):
    df = cleaning.clean(raw_rows(spark, [{"id": "A-1", "distance_mi": float("nan")},
                                        {"id": "A-2", "distance_mi": float("nan")}]))
    assert df.count() == 1


def test_required_fields_drop_null_and_nan(spark):
    rows = [{"id": "A-1", "start_time": None}, {"id": "A-2", "end_time": None, "city": "B"},
            {"id": "A-3", "start_lat": None, "city": "C"}, {"id": "A-4", "start_lng": None, "city": "D"},
            {"id": "A-5", "start_lat": float("nan"), "city": "E"}, {"id": "A-6", "city": "kept"}]
    assert [r["city"] for r in cleaning.clean(raw_rows(spark, rows)).collect()] == ["kept"]


def test_optional_fields_stay_null(spark):
    row = cleaning.clean(raw_rows(spark, [{"city": None, "state": None, "wind_direction": None,
                                          "severity": None}])).first()
    assert row["city"] is None and row["state"] is None and row["wind_direction"] is None
    assert row["severity"] is None


def test_fill_defaults_nan_and_null(spark):
    row = cleaning.clean(raw_rows(spark, [{"humidity_perc": float("nan"), "weather_condition": None,
                                          "visibility_mi": None}])).first()
    assert row["humidity_perc"] == 0.0 and row["weather_condition"] == "Unknown"
    assert row["visibility_mi"] == 0.0


def test_empty_string_is_not_missing(spark):
    row = cleaning.clean(raw_rows(spark, [{"weather_condition": ""}])).first()
    assert row["weather_condition"] == ""


def test_rush_hour_boundaries(spark):
    times = [(6, 59, 59), (7, 0, 0), (9, 59, 59), (10, 0, 0), (15, 59, 59), (16, 0, 0), (18, 59, 59), (19, 0, 0)]
    rows = [{"id": f"A-{i}", "city": f"C{i}", "start_time": dt.datetime(2024, 1, 6, *t),
             "end_time": dt.datetime(2024, 1, 6, 23, 0, 0)} for i, t in enumerate(times)]
    got = {r["city"]: r["is_rush_hour"] for r in _master(spark, rows).collect()}
    assert [got[f"C{i}"] for i in range(len(times))] == [0, 1, 1, 0, 0, 1, 1, 0]


def test_weekend_and_day_of_week(spark):
    rows = [{"id": f"A-{d}", "city": f"C{d}", "start_time": dt.datetime(2024, 1, d, 8, 0),
             "end_time": dt.datetime(2024, 1, d, 9, 0)} for d in (5, 6, 7, 8)]
    got = {r["city"]: (r["day_of_week"], r["is_weekend"], r["is_rush_hour"]) for r in _master(spark, rows).collect()}
    assert [got[f"C{d}"] for d in (5, 6, 7, 8)] == [(6, 0, 1), (7, 1, 1), (1, 1, 1), (2, 0, 1)]


def test_duration_truncates_each_end(spark):
    start = dt.datetime(2024, 1, 5, 0, 0, 0)
    rows = [{"city": "a", "start_time": start, "end_time": start + dt.timedelta(seconds=90)},
            {"city": "b", "start_time": start, "end_time": start - dt.timedelta(seconds=90)},
            {"city": "c", "start_time": start.replace(microsecond=900000),
             "end_time": dt.datetime(2024, 1, 5, 0, 1, 0, 100000)}]
    got = {r["city"]: r["duration_min"] for r in _master(spark, rows).collect()}
    assert got == {"a": 1.5, "b": -1.5, "c": 1.0}


def test_duration_ignores_session_time_zone(spark):
    rows = [{"start_time": dt.datetime(2024, 3, 10, 1, 30), "end_time": dt.datetime(2024, 3, 10, 3, 30)}]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _master(spark, rows).first()["duration_min"] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _copies(spark, n, **over):
    return [{"id": f"A-{over.get('city', '')}{over.get('weather_condition', '')}{over.get('state', '')}{i}",
             "start_time": dt.datetime(2024, 1, 5, 8, 0) + dt.timedelta(seconds=i), **over} for i in range(n)]


def test_report_order(spark):
    from roadpulse.plans import jobs
    from tests.conftest import sample_dir
    rows = jobs.state_hotspots(spark, sample_dir()).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    months = [r["month"] for r in jobs.monthly_trend(spark, sample_dir()).collect()]
    assert months == sorted(months)
    sev = [r["avg_severity"] for r in jobs.weather_impact(spark, sample_dir()).collect()]
    assert sev == sorted(sev, reverse=True)
    assert not any(math.isnan(s) for s in sev)


def test_top_k_has_no_global_sort(spark):
    from roadpulse.plans import jobs
    from tests.conftest import sample_dir
    plan = jobs.top_cities(spark, sample_dir())._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_standardize_names_on_sender_spelling(spark):
    df = spark.createDataFrame([tuple(range(len(schema.SENDER_COLUMNS)))], schema.SENDER_COLUMNS)
    assert cleaning.standardize_names(df).columns == schema.REPORT_COLUMNS
    renamed = cleaning.standardize_names(df, overrides={"ID": "report_id"})
    assert renamed.columns[0] == "report_id"


def test_table_preview_and_profile(spark):
    from roadpulse.operators import quality
    raw = raw_rows(spark, [{"id": f"A-{i}", "city": None if i % 2 else "X"} for i in range(8)])
    assert quality.preview(raw, 5).count() == 5
    prof = {r["column_name"]: r for r in quality.table_profile([("raw", raw)]).collect()}
    assert prof["city"]["null_count"] == 4 and prof["city"]["row_count"] == 8
    assert prof["start_time"]["data_type"] == "timestamp_ntz" and prof["id"]["position"] == 1

"""Report versions, merged incidents, place histories, weekly forecasts and the
withdrawal of removed files. All rows are made up for the tests."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from roadpulse.operators import features, forecast, history, incidents
from roadpulse.plans import jobs, withdrawal
from tests.compare import spark_rows
from tests.conftest import sample_dir
from tests.rows import raw_rows

NOON = dt.datetime(2024, 1, 5, 12)


def _landed(hour, file, **values):
    return {"source_key": f"raw_data/{file}.csv", "received_at": NOON + dt.timedelta(hours=hour), **values}


def _versions(table):
    rows = history.report_versions(table).select("id", "severity", "received_at", "version", "valid_to", "changed")
    return sorted(spark_rows(rows), key=lambda r: (r[0], r[3]))


def test_files_merge_into_the_history_in_any_order(spark, tmp_path):
    files = [[_landed(0, "a", severity=2), _landed(0, "a", severity=2)], [_landed(1, "b", severity=3, city=None)],
             [_landed(2, "c", severity=2)], [_landed(3, "d", severity=2), _landed(3, "d", id="A-2", temperature_f=float("nan"))],
             [_landed(4, "e", id="A-2", temperature_f=float("nan"))]]
    whole = _versions(history.merge_arrivals(spark, raw_rows(spark, sum(files, [])), str(tmp_path / "whole")))
    assert [(r[0], r[1], r[3], r[5]) for r in whole] == [
        ("A-1", 2, 1, ()), ("A-1", 3, 2, ("severity", "city")), ("A-1", 2, 3, ("severity", "city")), ("A-2", 2, 1, ())]
    assert [r[4] for r in whole] == [whole[1][2], whole[2][2], None, None]
    # File b lands last, between two that said the same; d is merged twice.
    for i in (3, 2, 0, 3, 4, 1):
        merged = history.merge_arrivals(spark, raw_rows(spark, files[i]), str(tmp_path / "parts"))
    assert _versions(merged) == whole and merged.count() == 6
    then = history.as_of(history.report_versions(merged), "2024-01-05 13:30:00").collect()
    assert [(r["id"], r["severity"]) for r in then] == [("A-1", 3)]


def test_each_value_comes_from_the_latest_report_that_has_one(spark):
    rows = [_landed(0, "a", id="A-1", temperature_f=50.0, city="Old", source="Police-CAD"),
            _landed(2, "b", id="A-2", temperature_f=float("nan"), city="New", county=None),
            _landed(2, "b", id="A-3", temperature_f=None, city=None, county=None, state="IN", severity=None, source=None)]
    clusters = spark.createDataFrame([("A-1", "A-1"), ("A-2", "A-1"), ("A-3", "A-1")], "id string, cluster_id string")
    [got] = incidents.merged_incidents(raw_rows(spark, rows), clusters).collect()
    assert (got["reports"], got["sources"]) == (3, ["DOT-Feed", "Police-CAD"])
    assert (got["temperature_f"], got["city"], got["county"], got["state"], got["severity"]) == (50.0, "New", "Green", "IN", 2)


def test_an_incident_of_one_report_is_that_report(spark, capsys):
    rows = raw_rows(spark, [_landed(0, "a", temperature_f=float("nan"), source=None)])
    clusters = spark.createDataFrame([("A-1", "A-1", 1)], "id string, cluster_id string, cluster_size long")
    merged = incidents.merged_incidents(rows, clusters)
    [got] = merged.collect()
    assert (got["reports"], got["sources"], got["temperature_f"], got["city"]) == (1, [], None, "Springfield")
    merged.explain()
    assert "Union" in capsys.readouterr().out


@pytest.mark.parametrize("job", [jobs.secondary_accidents, jobs.place_history])
def test_only_the_columns_of_place_and_time_are_read(spark, capsys, job):
    job(spark, sample_dir()).explain()
    assert "description" not in capsys.readouterr().out


def _crowd(count=700):
    """Accidents on a fine grid, so that many lie exactly at a bound or share a start."""
    pick = random.Random(5)
    return [{"id": f"A-{i}", "severity": pick.choice([2, 4, None]), "start_lat": 30 + pick.randrange(12) * 0.005,
             "start_lng": -90 + pick.randrange(12) * 0.005,
             "start_time": dt.datetime(2020, 1, 1) + dt.timedelta(days=pick.randrange(900))} for i in range(count)]


def test_forecast_uses_earlier_weeks_only(spark):
    first, last = dt.date(2021, 3, 1), dt.date(2021, 3, 15)
    rows = [{"start_time": dt.datetime(2021, 1, 4) + dt.timedelta(hours=7 * i), "distance_mi": float(i)} for i in range(250)]
    rows += [{"start_time": dt.datetime(2021, 3, 10, 5), "state": None}]
    rows = [{**r, "end_time": r["start_time"] + dt.timedelta(hours=1)} for r in rows]
    late = {"start_time": dt.datetime(2021, 3, 8), "end_time": dt.datetime(2021, 3, 9)}
    master = features.master_clean(raw_rows(spark, rows))
    got = {(r[0], r[1]): r for r in forecast.weekly_forecast(master, first, last).collect()}
    assert len(got) == 21 + 7 and all(day >= dt.date(2021, 3, 15) for state, day in got if state is None)
    assert sum(r["accidents"] for r in got.values()) == sum(r["start_time"].date() >= first and r.get("state", "IL") is not None for r in rows
                                                            if r["start_time"].date() < dt.date(2021, 3, 22))
    more = features.master_clean(raw_rows(spark, rows + [{**late, "distance_mi": 1000.0 + i} for i in range(50)]))
    changed = {(r[0], r[1]): r for r in forecast.weekly_forecast(more, first, last).collect()}
    for key, row in got.items():
        if key[0] and key[1] < dt.date(2021, 3, 15):
            assert changed[key]["predicted"] == row["predicted"]
    assert changed["IL", dt.date(2021, 3, 15)]["predicted"] > got["IL", dt.date(2021, 3, 15)]["predicted"]


def test_forecast_beats_the_week_before(spark):
    table = jobs.weekly_accident_forecast(spark, sample_dir()).toPandas()
    master = jobs.master_clean(spark, sample_dir()).selectExpr("state", "to_date(start_time) AS day").groupBy("state", "day").count().toPandas()
    counts = {(s, d): n for s, d, n in master.itertuples(index=False)}
    naive = [counts.get((s, d - dt.timedelta(days=7)), 0) for s, d in zip(table["state"], table["day"])]
    assert ((table["predicted"] - table["accidents"]) ** 2).sum() < ((np.array(naive) - table["accidents"]) ** 2).sum()

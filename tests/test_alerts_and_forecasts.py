"""Top shares, permutation importance, clearance forecasts, SQL reports and the
search for earlier open accidents. All rows are made up for the tests."""

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.ml import clearance, importance
from roadpulse.operators import features, sql_reports
from tests.rows import raw_rows


def _master(spark, count=600):
    pick, start = random.Random(2), dt.datetime(2021, 1, 1)
    rows = []
    for i in range(count):
        slow = pick.random() < 0.5
        begin = start + dt.timedelta(hours=i)
        minutes = (200 if slow else 20) + pick.randrange(10) if i % 50 else -500_000
        rows.append({"id": str(i), "city": "Slowville" if slow else "Quickton", "severity": 4 if slow else 2, "distance_mi": 9.0 if slow else 0.1,
                     "start_time": begin, "end_time": begin + dt.timedelta(minutes=minutes), "humidity_perc": float(pick.randrange(100))})
    return features.master_clean(raw_rows(spark, rows))


def test_clearance_forecast_follows_the_city(spark, scratch):
    known, new = clearance.split_at(_master(spark), dt.datetime(2021, 1, 20))
    clearance.train_clearance_model(known, os.path.join(scratch, "clearance"))
    model = PipelineModel.load(os.path.join(scratch, "clearance"))
    unseen = new.limit(1).withColumn("city", F.lit("Elsewhere")).withColumn("state", F.lit(None).cast("string"))
    got = clearance.forecast_clearance(model, new.unionByName(unseen)).collect()
    assert len(got) == new.count() + 1 and all(0 <= r["predicted_min"] < 1e6 for r in got)
    assert all(r["predicted_min"] > 100 for r in got if r["city"] == "Slowville")
    assert all(r["predicted_min"] < 60 for r in got if r["city"] == "Quickton")


def _passes(spark, partitions, run):
    """How many stages of `run` go over a table of that many partitions."""
    group, tracker = f"passes-{uuid.uuid4().hex}", spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "passes over the input")
    run()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {i for job in tracker.getJobIdsForGroup(group) for i in tracker.getJobInfo(job).stageIds}
    return sum(info.numTasks == info.numCompletedTasks == partitions for info in map(tracker.getStageInfo, stages) if info)


def test_clearance_model_reads_the_whole_input_only_to_draw_rows(spark, scratch):
    master = _master(spark, 100).repartition(23)
    assert _passes(spark, 23, lambda: clearance.train_clearance_model(master, os.path.join(scratch, "clearance"), 50)) <= 3


def test_mixed_up_values_move_unchanged_without_windows(spark, capsys):
    ml = features.ml_ready(_master(spark))
    mixed = importance.mixed_up(ml, schema.ML_FEATURES, schema.LABEL)
    rows = mixed.collect()
    assert len(rows) == ml.count()
    for feature in ("distance_mi", "humidity_perc", "month", "state"):
        assert sorted(r[feature] for r in rows) == sorted(r[f"_{feature}"] for r in rows)
    assert sum(r["humidity_perc"] != r["_humidity_perc"] for r in rows) > len(rows) / 2
    capsys.readouterr()
    mixed.explain()
    assert "Window" not in capsys.readouterr().out

"""Severity model: split, metrics, search limits, storage and reload."""

import os
import threading

import pytest
from pyspark.sql import functions as F
from roadpulse.plans import jobs, model
from roadpulse.sources import tables
from tests.conftest import sample_dir


def test_split_is_deterministic_with_target_shares(spark):
    split = jobs.training_split(spark, sample_dir())
    a = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(a.values())
    assert total >= 9000
    for name, share in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
        assert abs(a[name] / total - share) <= 0.02
    again = {r["split"]: r["count"] for r in jobs.training_split(spark, sample_dir()).groupBy("split").count().collect()}
    assert a == again
    cols = [c for c in split.columns if c != "split"]
    per_row = split.groupBy(*cols).agg(F.countDistinct("split").alias("n"))
    assert per_row.filter(F.col("n") > 1).count() == 0


def test_majority_baseline(spark):
    base = {r["split"]: r for r in jobs.majority_baseline(spark, sample_dir()).collect()}
    assert set(base) == {"train", "validation", "test"}
    assert len({r["majority_class"] for r in base.values()}) == 1


class _Together:
    """Fits only once as many fits as the barrier waits for have begun."""

    def __init__(self, barrier, estimator):
        self.barrier, self.estimator = barrier, estimator

    def fit(self, data):
        self.barrier.wait(30)
        return self.estimator.fit(data)


class _Dealt:
    """Notes over how many partitions the rows to fit on are dealt."""

    def __init__(self, estimator):
        self.estimator, self.partitions = estimator, None

    def fit(self, data):
        self.partitions = data.rdd.getNumPartitions()
        return self.estimator.fit(data)

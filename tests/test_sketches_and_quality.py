"""Approximate summaries against exact answers, and quality jobs against
brute force in Python."""

import datetime as dt
import random
import math
import unicodedata

from pyspark.sql import functions as F

from roadpulse.ml import dataset
from roadpulse.operators import sketches
from roadpulse.plans import jobs
from roadpulse.sources import tables
from tests.conftest import sample_dir
from tests.rows import raw_rows


def test_approx_distinct_cities_within_bounds(spark):
    raw = tables.reports(spark, sample_dir())
    exact = {r["state"]: r["n"] for r in raw.groupBy("state").agg(F.countDistinct("city").alias("n")).collect()}
    approx = {r["state"]: r["approx_cities"] for r in jobs.approx_distinct_cities_per_state(spark, sample_dir()).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        if n < 20:
            assert approx[state] == n
        else:
            assert abs(approx[state] - n) <= 0.05 * n


def test_clearance_percentiles_rank_bound(spark):
    master = jobs.master_clean(spark, sample_dir())
    values = {}
    for r in master.select("state", "duration_min").collect():
        values.setdefault(r["state"], []).append(r["duration_min"])
    for r in jobs.clearance_time_percentiles(spark, sample_dir()).collect():
        xs = sorted(values[r["state"]])
        n = len(xs)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_city_name_variants_brute_force(spark):
    raw = tables.reports(spark, sample_dir())
    groups = {}
    for r in raw.filter(F.col("city").isNotNull()).select("city", "state").collect():
        key = (unicodedata.normalize("NFC", r["city"]).strip().casefold(), r["state"])
        g = groups.setdefault(key, [set(), 0])
        g[0].add(r["city"])
        g[1] += 1
    expected = sorted((k[0], k[1], sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2)
    got = sorted((r["city_key"], r["state"], list(r["spellings"]), r["rows"])
                 for r in jobs.city_name_variants(spark, sample_dir()).collect())
    assert got == expected and len(got) > 0


def test_hotspot_centres_assign_rows_to_nearest(spark):
    centres = jobs.hotspot_centers(spark, sample_dir()).collect()
    master = jobs.master_clean(spark, sample_dir())
    assert sum(c["accidents"] for c in centres) == master.count()
    assert len(centres) == 12

    def scaled(lat, lng):
        return lat, lng * math.cos(math.radians(lat))

    points = [scaled(r["start_lat"], r["start_lng"]) for r in master.select("start_lat", "start_lng").collect()]
    means = [scaled(c["center_lat"], c["center_lng"]) for c in centres]
    counts = [0] * len(means)
    for x, y in points:
        best = min(range(len(means)), key=lambda i: (x - means[i][0]) ** 2 + (y - means[i][1]) ** 2)
        counts[best] += 1
    moved = sum(abs(a - c["accidents"]) for a, c in zip(counts, centres)) / 2
    assert moved <= 0.01 * len(points)


def test_quarantine_rows_follow_rules(spark):
    q = jobs.quarantine_invalid_reports(spark, sample_dir())
    reasons = {r["reason"] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"missing_required", "missing_severity", "bad_severity", "end_before_start", "zero_position"}
    assert "missing_required" in reasons


def test_write_validated_splits_rows(spark, scratch):
    import os

    from roadpulse.operators import quality
    raw = tables.reports(spark, sample_dir())
    quality.write_validated(raw, os.path.join(scratch, "valid"), os.path.join(scratch, "bad"))
    valid = spark.read.parquet(os.path.join(scratch, "valid"))
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    assert valid.columns == raw.columns
    broken = quality.with_violations(raw).filter(F.size("violations") > 0).count()
    assert valid.count() + broken == raw.count()
    assert bad.count() == jobs.quarantine_invalid_reports(spark, sample_dir()).count()


def test_an_empty_city_name_counts(spark):
    rows = raw_rows(spark, [{"city": c} for c in ("", "Ada", "Bex", None)])
    assert [r["approx_cities"] for r in sketches.approx_distinct_cities_per_state(rows).collect()] == [3]


def test_content_keys_tell_microseconds_apart(spark):
    times = [dt.datetime(2024, 1, 5, 8, 0, 0, us) for us in (0, 1)]
    rows = raw_rows(spark, [{"start_time": t} for t in times])
    assert rows.select(dataset.content_key(rows, ["start_time"])).distinct().count() == 2

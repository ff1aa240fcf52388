"""Streaming jobs on a landing folder built by the test: results equal the
batch answers, however files are batched, and after a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from roadpulse.sources import tables
from roadpulse.streaming import arrivals, refresh, stateful
from tests.conftest import sample_dir

FILES = 8


@pytest.fixture(scope="module")
def sample(spark):
    raw = tables.reports(spark, sample_dir())
    order = (raw.groupBy("source_key").agg(F.min("received_at").alias("t"))
             .withColumn("n", F.row_number().over(Window.orderBy("t", "source_key"))))
    return raw.join(order.filter(F.col("n") <= FILES), "source_key").select(*raw.columns, "n")


def land(sample, landing, first, last):
    for n in range(first, last + 1):
        path = os.path.join(landing, f"arrival={n:05d}")
        sample.filter(F.col("n") == n).drop("n").coalesce(1).write.mode("overwrite").parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.utime(os.path.join(path, f), (1_700_000_000 + n, 1_700_000_000 + n))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def _first_versions(sample):
    w = Window.partitionBy("id").orderBy("received_at", "source_key")
    return sample.withColumn("k", F.row_number().over(w)).filter(F.col("k") == 1)


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_first_arrivals_are_batching_invariant(spark, scratch, sample, per_trigger):
    landing, log, ckpt = (os.path.join(scratch, p) for p in ("landing", "log", "ckpt"))
    land(sample, landing, 1, 4)
    stream = arrivals.arrivals(spark, landing, per_trigger)
    arrivals.run_to_end(stateful.start_first_arrivals(stream, ["state", "start_time", "severity"], log, ckpt))
    land(sample, landing, 5, FILES)
    stream = arrivals.arrivals(spark, landing, per_trigger)
    arrivals.run_to_end(stateful.start_first_arrivals(stream, ["state", "start_time", "severity"], log, ckpt))
    first = _first_versions(sample)
    assert rows_of(stateful.dedupe_by_id(spark, log)) == rows_of(
        first.select("id", "source_key", "received_at", "start_time", "severity"))
    assert rows_of(stateful.state_counts(spark, log)) == rows_of(
        first.groupBy("state").agg(F.count(F.lit(1)).alias("reports")))


def test_hourly_windows_match_batch(spark, scratch, sample):
    landing, log, ckpt = (os.path.join(scratch, p) for p in ("landing", "log", "ckpt"))
    land(sample, landing, 1, FILES)
    arrivals.run_to_end(stateful.start_hourly_windows(arrivals.arrivals(spark, landing, 2), log, ckpt))
    got = stateful.read_hourly_windows(spark, log)
    late = F.col("start_time") < F.col("received_at") - F.expr("INTERVAL 30 DAYS")
    hour = F.to_timestamp_ntz(F.date_format("received_at", "yyyy-MM-dd HH:00:00"))
    expected = sample.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_key").alias("files"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"))
    assert rows_of(got.select("window_start", "rows", "files", "late_rows")) == rows_of(expected)


def test_daily_severity_counts_on_time_reports(spark, scratch, sample):
    landing, log, ckpt = (os.path.join(scratch, p) for p in ("landing", "log", "ckpt"))
    land(sample, landing, 1, FILES)
    arrivals.run_to_end(stateful.start_daily_severity(arrivals.arrivals(spark, landing, 1), log, ckpt))
    got = stateful.read_daily_severity(spark, log)
    on_time = sample.filter(F.col("start_time") >= F.col("received_at") - F.expr("INTERVAL 30 DAYS"))
    expected = on_time.groupBy(F.to_date("start_time").alias("day"), "severity").count()
    assert rows_of(got) == rows_of(expected)


def test_windows_ignore_landing_order_and_wrong_clocks(spark, scratch, sample):
    landing, days, hours = (os.path.join(scratch, p) for p in ("landing", "days", "hours"))
    # Made-up times: files months apart that land newest first, one report with a clock years ahead.
    times = [("2024-06-01 10:00:00", "2034-01-01 00:00:00"), ("2024-06-01 10:30:00", "2024-06-01 09:00:00"),
             ("2024-01-05 08:00:00", "2024-01-05 07:00:00"), ("2024-01-05 08:10:00", "2023-01-01 00:00:00")]
    one = sample.limit(1)
    for n, (received, started) in enumerate(times, 1):
        row = (one.withColumn("received_at", F.lit(received).cast("timestamp_ntz"))
               .withColumn("start_time", F.lit(started).cast("timestamp_ntz")).withColumn("n", F.lit(n)))
        land(row, landing, n, n)
    arrivals.run_to_end(stateful.start_daily_severity(arrivals.arrivals(spark, landing, 1), days, days + "-ckpt"))
    counts = {str(r["day"]): r["accidents"] for r in stateful.read_daily_severity(spark, days).collect()}
    assert counts == {"2034-01-01": 1, "2024-06-01": 1, "2024-01-05": 1}
    arrivals.run_to_end(stateful.start_hourly_windows(arrivals.arrivals(spark, landing, 1), hours, hours + "-ckpt"))
    windows = {str(r["window_start"]): (r["rows"], r["late_rows"])
               for r in stateful.read_hourly_windows(spark, hours).collect()}
    assert windows == {"2024-06-01 10:00:00": (2, 0), "2024-01-05 08:00:00": (2, 1)}


def test_dispatch_starts_each_notification_once(spark, scratch):
    from roadpulse.sources import uploads
    from roadpulse.streaming import dispatch
    events = tables.upload_events(spark, sample_dir())
    landing, log, ckpt = (os.path.join(scratch, p) for p in ("events", "log", "ckpt"))
    ordered = events.withColumn("half", F.when(F.col("event_time") < F.lit("2020-01-01").cast("timestamp_ntz"), 1)
                                .otherwise(2))
    calls = []

    def handler(batch, batch_id):
        calls.extend(r["event_id"] for r in batch.collect())

    for half in (1, 2):
        ordered.filter(F.col("half") == half).drop("half").write.mode("overwrite").parquet(
            os.path.join(landing, f"part={half}"))
        # The second landing repeats every notification of the first: a redelivery.
        if half == 2:
            ordered.filter(F.col("half") == 1).drop("half").write.mode("overwrite").parquet(
                os.path.join(landing, "part=3"))
        arrivals.run_to_end(dispatch.start_dispatch(spark, dispatch.notifications(spark, landing), handler, log, ckpt))
    expected = sorted(r["event_id"] for r in uploads.accepted_notifications(events).collect())
    assert sorted(calls) == expected
    assert sorted(r["event_id"] for r in dispatch.dispatched(spark, log).collect()) == expected


def test_replayed_refresh_batch_changes_nothing(spark, scratch, sample):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    land(sample, landing, 1, 3)
    arrivals.run_to_end(refresh.refresh_on_arrival(spark, arrivals.arrivals(spark, landing, 3), out, ckpt))
    before = rows_of(refresh.manifest(spark, out))
    master_before = refresh.published_table(spark, out, "master_clean").count()
    # Run the last batch again by hand, as Spark does after a failure.
    batch = refresh.distinct_raw(sample.filter(F.col("n") <= 3).drop("n"))
    refresh._process(spark, out)(batch, 0)
    assert rows_of(refresh.manifest(spark, out)) == before
    assert refresh.published_table(spark, out, "master_clean").count() == master_before

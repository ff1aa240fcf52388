"""The severity model job and its outputs, stored under one folder:

    split/             the labelled training table with its split (Parquet)
    model/             the chosen PipelineModel, preprocessing included
    leaderboard/       one row per candidate
    test_predictions/  the reloaded model's scores of the test rows

Later jobs read these written tables instead of recomputing the cleaning
shuffle, and scoring always goes through the model as reloaded from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.ml import dataset, evaluation, search
from roadpulse.operators import features
from roadpulse.plans import batch
from roadpulse.sources import sinks
from roadpulse.workspace import path_exists


def train(spark: SparkSession, raw: DataFrame, model_dir: str, **limits) -> DataFrame:
    """`train_on` for raw reports."""
    return train_on(spark, features.ml_ready(features.master_clean(raw)), model_dir, **limits)


def refresh_and_train(spark: SparkSession, raw: DataFrame, output_root: str, model_dir: str, **limits) -> DataFrame:
    """The whole job: publishes the datasets of `raw` under `output_root`, then
    trains on the ml_ready table as published. Returns the leaderboard."""
    batch.refresh(spark, raw, output_root)
    return train_on(spark, sinks.read_published(spark, output_root, "ml_ready"), model_dir, **limits)


def train_on(spark: SparkSession, ml: DataFrame, model_dir: str, **limits) -> DataFrame:
    """Splits the ml_ready rows, searches the candidates, stores the best,
    reloads it and scores the test rows. Returns the leaderboard."""
    split_path = os.path.join(model_dir, "split")
    dataset.training_split(ml).write.mode("overwrite").parquet(split_path)
    split_rows = spark.read.parquet(split_path)
    board = search.search(spark, split_rows, model_dir, **limits)
    model = search.load_model(model_dir)
    test = split_rows.filter(F.col("split") == "test").drop("split")
    (evaluation.score(model, test, keep=("state",))
     .write.mode("overwrite").parquet(os.path.join(model_dir, "test_predictions")))
    return board


def is_trained(spark: SparkSession, model_dir: str) -> bool:
    """Whether `model_dir` holds the complete output of a model job."""
    return (search.has_model(spark, model_dir)
            and path_exists(spark, os.path.join(model_dir, "test_predictions", "_SUCCESS")))


def ensure_trained(spark: SparkSession, raw: DataFrame, model_dir: str) -> None:
    """Trains only if no complete model job output exists in `model_dir`."""
    if not is_trained(spark, model_dir):
        train(spark, raw, model_dir)


RUN_SCHEMA = "finished_at timestamp, outcome string, error string"


def publish_and_train(spark: SparkSession, raw: DataFrame, output_root: str, model_dir: str, **limits) -> DataFrame:
    """`refresh_and_train` with a one-row report on the published rows and on how the
    stored model does on the test rows, beside the accuracy of always predicting the
    most common class. How each run ended is kept in `output_root`/runs."""
    def record(outcome: str, error: str | None = None) -> None:
        (spark.createDataFrame([(None, outcome, error)], RUN_SCHEMA).withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(os.path.join(output_root, "runs")))

    try:
        refresh_and_train(spark, raw, output_root, model_dir, **limits)
    except Exception as failure:
        record("failed", str(failure))
        raise
    record("succeeded")
    published = sinks.read_published(spark, output_root, "ml_ready").agg(
        F.count("*").alias("published_rows"), F.count("severity").alias("labelled_rows"))
    metrics = evaluation.classification_metrics(test_predictions(spark, model_dir)).select(
        F.col("rows").alias("test_rows"), F.col("accuracy").alias("test_accuracy"), F.col("macro_f1").alias("test_macro_f1"))
    baseline = dataset.majority_baseline(split_rows(spark, model_dir)).filter("split = 'test'").select("baseline_accuracy")
    return published.join(metrics, how="left").join(baseline, how="left")


def severity_drift(spark: SparkSession, raw: DataFrame, cutoff: dt.datetime, model_dir: str, **limits) -> DataFrame:
    """(arrival_month, rows, accuracy, baseline_accuracy) of a severity model on the
    reports that arrived from `cutoff` on. The model in `model_dir`, trained now if
    there is none, has only seen reports that arrived before; the baseline is their
    most common severity."""
    rows = features.master_with_arrival(raw)
    ml = features.ml_ready(rows).filter(F.col(schema.LABEL).isNotNull())
    limit = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    before, after = ml.filter(F.col("arrived_at") < limit).drop("arrived_at"), ml.filter(F.col("arrived_at") >= limit)
    if not is_trained(spark, model_dir):
        train_on(spark, before, model_dir, **limits)
    counts = split_rows(spark, model_dir).groupBy(schema.LABEL).count()
    common = counts.sort(F.desc("count"), schema.LABEL).first()[schema.LABEL]
    month = F.trunc(F.to_date("arrived_at"), "month").cast("timestamp_ntz").alias("arrival_month")
    scored = search.load_model(model_dir).transform(after)
    return scored.groupBy(month).agg(
        F.count("*").alias("rows"), F.avg((F.col("prediction") + 1 == F.col(schema.LABEL)).cast("double")).alias("accuracy"),
        F.avg((F.col(schema.LABEL) == common).cast("double")).alias("baseline_accuracy"))


def split_rows(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(model_dir, "split"))


def test_predictions(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(model_dir, "test_predictions"))


def leaderboard(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(model_dir, "leaderboard"))


def importance(spark: SparkSession, model_dir: str) -> DataFrame:
    model = search.load_model(model_dir)
    sample = search.with_label(split_rows(spark, model_dir).filter(F.col("split") == "test"))
    return evaluation.feature_importance(model, sample)

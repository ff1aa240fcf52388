"""Forecasts of how long a new accident takes to clear.

Recorded clearance times range from negative ones to weeks, and all are kept. The
model is therefore fitted on the logarithm of the minutes, where a few extreme
values weigh little, with a Huber loss, which weighs them less still."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.ml import search

# What is known while an accident is still open. Severity and flags are categories here, so that NULL is one too.
KNOWN = [c for c in schema.MASTER_COLUMNS if c not in ("start_time", "end_time", "duration_min", "year")]
LONGEST_MIN = 60 * 24 * 365.0


def _inputs(master: DataFrame) -> DataFrame:
    """The feature table with its known columns as numbers and categories."""
    kinds = {f.name: f.dataType.simpleString() for f in master.schema.fields}
    return master.withColumns({f"in_{c}": F.col(c) if kinds[c] == "double" else F.coalesce(F.col(c).cast("string"), F.lit("missing"))
                               for c in KNOWN})


def train_clearance_model(master: DataFrame, path: str, training_rows: int = 2_000_000) -> None:
    """Fits the forecast on feature rows and stores it at `path`; on about
    `training_rows` of them at most, drawn by a hash of the row."""
    master = search.rows_to_fit_on(master, master.count(), training_rows)
    rows = _inputs(master).withColumn("target", F.log1p(F.greatest("duration_min", F.lit(0.0))))
    prepared = search.preprocessing(rows, [f"in_{c}" for c in KNOWN]).fit(rows)
    line = LinearRegression(featuresCol=search.LINEAR_FEATURES, labelCol="target", loss="huber", regParam=0.001, maxIter=80)
    fitted = line.fit(prepared.transform(rows))
    master.unpersist()
    PipelineModel(stages=[*prepared.stages, fitted]).write().overwrite().save(path)


def forecast_clearance(model: PipelineModel, master: DataFrame) -> DataFrame:
    """(state, city, start_time, duration_min, predicted_min) for every feature row.
    Forecasts lie between zero and a year, for unseen categories too."""
    minutes = F.expm1(F.least(F.greatest("prediction", F.lit(0.0)), F.log1p(F.lit(LONGEST_MIN))))
    return model.transform(_inputs(master)).select("state", "city", "start_time", "duration_min", minutes.alias("predicted_min"))


def split_at(master: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The feature rows that start before `cutoff`, and the others."""
    limit = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    return master.filter(F.col("start_time") < limit), master.filter(F.col("start_time") >= limit)

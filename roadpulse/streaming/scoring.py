"""Scores newly landed reports with the stored severity model.

Each arriving row is cleaned row by row (required fields, defaults) and
derived into its ml_ready form; rows are then keyed by content and each
distinct key is scored once, with streaming deduplication holding the keys
seen so far. Since cleaning's own distinct only removes rows that map to
the same ml_ready row, this gives exactly the distinct ml_ready rows of the
whole table. The model is loaded from storage and never refitted here.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schema
from roadpulse.config import CLEANING
from roadpulse.functions import canonical_double
from roadpulse.ml.dataset import content_key
from roadpulse.operators import cleaning, features


def distinct_ml_rows(stream: DataFrame) -> DataFrame:
    kept = stream.select(*[canonical_double(c).alias(c) if c in schema.DOUBLE_COLUMNS else F.col(c)
                           for c in schema.CLEAN_COLUMNS])
    clean = cleaning.fill_defaults(cleaning.require_fields(kept, CLEANING.required), CLEANING.fill)
    ml = features.ml_ready(features.add_features(clean).select(*schema.MASTER_COLUMNS))
    return ml.withColumn("row_key", content_key(ml, schema.ML_COLUMNS)).dropDuplicates(["row_key"])


def start_scoring(stream: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Appends (row_key, predicted_severity, probability) for every new
    distinct ml_ready row to Parquet at `output`; the file sink's own log
    makes each batch land exactly once."""
    scored = model.transform(distinct_ml_rows(stream)).select(
        "row_key",
        (F.col("prediction") + F.lit(1)).cast("int").alias("predicted_severity"),
        vector_to_array(F.col("probability")).alias("probability"),
    )
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

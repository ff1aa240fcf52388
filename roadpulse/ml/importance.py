"""Permutation importance: what a stored model loses when one feature is mixed up."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schema
from roadpulse.ml.dataset import content_key
from roadpulse.workspace import shared_root

GROUP_ROWS = 10_000


def mixed_up(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """`rows` with `_<feature>` for each feature: its value in another row.

    Rows are dealt at random into groups of about GROUP_ROWS. For each feature every
    row takes the value of the next row of its group, in an order drawn for that
    feature, and the last takes the first's; so values move unchanged and no task
    orders the whole table. Orders follow from the rows, so a rerun gives the same.
    A group is mixed up for all features at once, so its rows are sorted only once."""
    groups = max(1, rows.count() // GROUP_ROWS)
    own = rows.select(*features, label)
    keyed = own.withColumn("_key", content_key(rows, [*features, label]))
    ordered = keyed.select(F.pmod(F.xxhash64("_key"), F.lit(groups)).alias("_group"), *features, label,
                           *[F.xxhash64("_key", F.lit(f)).alias(f"_order_{f}") for f in features])

    def mixed(group: pa.Table) -> pa.Table:
        table = group.select([*features, label])
        for feature in features:
            order = group[f"_order_{feature}"].to_numpy().argsort(kind="stable")
            source = np.empty_like(order)
            source[order] = np.roll(order, -1)
            table = table.append_column(f"_{feature}", group[feature].take(pa.array(source)))
        return table

    fields = [T.StructField(f.name, f.dataType) for f in own.schema.fields]
    moved = [T.StructField(f"_{f.name}", f.dataType) for f in fields[:-1]]
    return ordered.groupBy("_group").applyInArrow(mixed, T.StructType(fields + moved))


def permutation_importance(model: PipelineModel, rows: DataFrame, features: Sequence[str] = tuple(schema.ML_FEATURES),
                           label: str = schema.LABEL) -> DataFrame:
    """(feature, accuracy, permuted_accuracy, loss) of a severity model on labelled
    rows. The model is never trained again."""
    shared_root(rows.sparkSession)
    moved = mixed_up(rows, features, label).checkpoint()
    variants = moved.withColumn("_feature", F.explode(F.array(F.lit(""), *map(F.lit, features))))
    variants = variants.select("_feature", label, *[
        F.when(F.col("_feature") == f, F.col(f"_{f}")).otherwise(F.col(f)).alias(f) for f in features])
    right = (F.col("prediction") + 1 == F.col(label)).cast("double")
    scored = model.transform(variants).groupBy("_feature").agg(F.avg(right).alias("permuted_accuracy"))
    accuracy = F.max(F.when(F.col("_feature") == "", F.col("permuted_accuracy"))).over(Window.partitionBy())
    return (scored.withColumn("accuracy", accuracy).filter("_feature != ''")
            .select(F.col("_feature").alias("feature"), "accuracy", "permuted_accuracy",
                    (F.col("accuracy") - F.col("permuted_accuracy")).alias("loss")))

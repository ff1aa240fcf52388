"""Training rows: content keys and a deterministic split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schema
from roadpulse.functions import canonical_double

SPLITS = ("train", "validation", "test")


def _canonical(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [canonical_double(c).alias(c) if isinstance(types[c], T.DoubleType) else F.col(c)
            for c in columns]


def content_key(df: DataFrame, columns: Sequence[str] = tuple(schema.ML_COLUMNS)) -> Column:
    """SHA-256 of the row's values: equal rows share a key, different rows
    (NULL and NaN spelled out, 0.0 equal to -0.0, times to the microsecond)
    get different keys."""
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    values = [F.col(c).cast("string").alias(c) if c in times else v
              for c, v in zip(columns, _canonical(df, columns))]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def content_bucket(df: DataFrame, columns: Sequence[str], buckets: int = 10000) -> Column:
    """A bucket in [0, buckets) that depends only on the row's values."""
    return F.pmod(F.xxhash64(*_canonical(df, columns)), F.lit(buckets))


def training_split(ml: DataFrame, fractions: Sequence[float] = (0.70, 0.15, 0.15),
                   label: str = schema.LABEL) -> DataFrame:
    """Rows with a label, each tagged train, validation or test by a hash of
    its values, so copies share a split and reruns agree."""
    columns = [c for c in ml.columns]
    bucket = content_bucket(ml, columns)
    cut_train = int(round(fractions[0] * 10000))
    cut_valid = int(round((fractions[0] + fractions[1]) * 10000))
    split = (F.when(bucket < cut_train, F.lit(SPLITS[0]))
             .when(bucket < cut_valid, F.lit(SPLITS[1]))
             .otherwise(F.lit(SPLITS[2])))
    return ml.filter(F.col(label).isNotNull()).withColumn("split", split)


def majority_baseline(split_rows: DataFrame, label: str = schema.LABEL) -> DataFrame:
    """Accuracy per split of always predicting the most common training label
    (the smallest label on a tie). The majority is picked by a window over
    the small (split, label) count table, never over input rows."""
    per_split = split_rows.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    is_train = F.col("split") == "train"
    everything = Window.partitionBy()
    majority = F.min_by(F.when(is_train, F.col(label)),
                        F.when(is_train, F.struct(-F.col("n"), F.col(label)))).over(everything)
    tagged = per_split.withColumn("majority_class", majority)
    return tagged.groupBy("split", "majority_class").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col(label) == F.col("majority_class"), F.col("n")).otherwise(F.lit(0))).alias("hits"),
    ).select("split", F.col("majority_class").cast("int"), "rows",
             (F.col("hits") / F.col("rows")).alias("baseline_accuracy"))

"""Bounded-memory summaries: distinct counts, percentiles and heavy hitters.

All are mergeable aggregates, so Spark computes them partially on each
partition and merges small sketches in the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import REPORTS


def approx_distinct_cities_per_state(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL cities per state from an HLL sketch.

    With lg_config_k = 14 the relative standard error is about 0.8%, so the
    estimate stays within 5% with wide margin; small sets are held as exact
    coupon lists inside the sketch, which keeps counts below 20 exact. The
    prefix counts an empty name, which a sketch would skip."""
    return raw.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "city"), lg_config_k)).cast("long").alias("approx_cities"))


def clearance_time_percentiles(master: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate clearance-time percentiles per state. `accuracy` 10000 bounds
    the rank error at n / 10000, well inside 1% of n; each value returned is
    an observed duration."""
    pct = F.percentile_approx("duration_min", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    out = master.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p"))
    return out.select("state", "rows", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_top_streets(raw: DataFrame, k: int = REPORTS.ranking_k) -> DataFrame:
    """The k (street, state) groups with the most raw rows.

    Counts are exact: the partial aggregation already holds one counter per
    distinct (street, state) per partition, which is as small as a sketch
    with the required 0.1% error would be, and exact counts satisfy that
    error bound trivially."""
    return (raw.filter(F.col("street").isNotNull())
            .groupBy("street", "state").agg(F.count(F.lit(1)).alias("approx_rows"))
            .orderBy(F.col("approx_rows").desc(), "street", F.col("state").asc_nulls_last())
            .limit(k))

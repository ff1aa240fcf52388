"""Missing weather values filled from the latest observation of the same station.

Reports are both what asks for a value and what observes one. Per station and day
they are put in order of time, and each missing value takes the last one observed
before it. An observation also enters the next day when it may still serve there,
so a busy station is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.config import CLEANING
from roadpulse.functions import epoch_micros, is_missing

DAY = 86_400_000_000
VALUES = tuple(CLEANING.fill)


def fill_weather_gaps(raw: DataFrame, hours: float = 3) -> DataFrame:
    """One row per (id, source_key) with the weather values that cleaning would
    otherwise replace by defaults, and `filled`, the number of those taken over.

    A value comes from the report of the same airport_code whose weather_timestamp
    is the latest of those at most `hours` before this report's start_time (on a tie
    from the smallest id, then source_key). Each value is filled on its own, and only
    from observed ones. What cannot be filled is NULL."""
    reach = int(hours * 3_600_000_000)
    doubles = [c for c in VALUES if c in schema.DOUBLE_COLUMNS]
    rows = (raw.dropDuplicates(["id", "source_key"])
            .select("id", "source_key", "airport_code", epoch_micros("start_time").alias("start"),
                    epoch_micros("weather_timestamp").alias("seen"),
                    *[F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in VALUES]))
    complete = ~F.greatest(*[is_missing(c) for c in VALUES])
    asks = F.col("airport_code").isNotNull() & F.col("start").isNotNull() & ~complete
    seen = F.col("airport_code").isNotNull() & F.col("seen").isNotNull()

    def event(kind: int, time: str, day: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(time).alias("time"), day.alias("day"))

    first, last = F.floor(F.col("seen") / DAY), F.floor((F.col("seen") + reach) / DAY)
    observed = F.transform(F.sequence(first, last), lambda day: event(0, "seen", day))
    own = F.array(event(1, "start", F.floor(F.col("start") / DAY)))
    events = F.concat(own, F.when(seen, observed).otherwise(F.array().cast("array<struct<kind:int,time:bigint,day:bigint>>")))
    # Rows that take nothing over need no order: they are dealt out by id.
    placed = (rows.withColumn("event", F.explode(events)).select("*", "event.*").drop("event")
              .withColumn("station", F.when((F.col("kind") == 0) | asks, F.struct("airport_code", F.lit(None).cast("string").alias("id")))
                          .otherwise(F.struct(F.lit(None).cast("string").alias("airport_code"), "id"))))
    before = (Window.partitionBy("station", "day").orderBy("time", "kind", F.desc("id"), F.desc("source_key"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def latest(c: str) -> Column:
        return F.last(F.when((F.col("kind") == 0) & F.col(c).isNotNull(), F.struct(F.col("time"), F.col(c).alias("value"))), True).over(before)

    found = placed.select("*", *[latest(c).alias(f"last_{c}") for c in VALUES]).filter(F.col("kind") == 1)
    usable = {c: asks & F.col(c).isNull() & (F.col(f"last_{c}.time") >= F.col("start") - reach) for c in VALUES}
    return found.select(
        "id", "source_key", *[F.when(usable[c], F.col(f"last_{c}.value")).otherwise(F.col(c)).alias(c) for c in VALUES],
        sum((F.when(usable[c], 1).otherwise(0) for c in VALUES), F.lit(0)).cast("int").alias("filled"))

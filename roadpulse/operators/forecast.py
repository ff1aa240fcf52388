"""Forecast of daily accidents per state for the week ahead.

A day's forecast is the state's recent daily level times the share that its weekday
usually has. Each week is forecast from the weeks before it only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weeks that set the level and the weekday shares, and the accidents per weekday
# that stand for equal shares until a state has its own.
LEVEL_WEEKS = 8
SHARE_WEEKS = 52
EVEN_ACCIDENTS = 20.0


def weekly_forecast(master: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """(state, day, accidents, predicted) for every day of the weeks that begin on the
    Mondays `first_week` to `last_week` and every state with a row before that week.

    Rows are counted per state and day first; all later steps work on those counts."""
    day = F.to_date("start_time")
    daily = (master.filter(day < F.lit(last_week + dt.timedelta(days=7)))
             .groupBy("state", day.alias("day")).agg(F.count(F.lit(1)).alias("accidents")))
    # Days without accidents count too, from the state's first week on.
    oldest = F.lit(first_week - dt.timedelta(weeks=SHARE_WEEKS))
    begun = daily.groupBy("state").agg(F.date_trunc("week", F.min("day")).cast("date").alias("begun"))
    empty = (begun.filter(F.col("begun") <= F.lit(last_week))
             .select("state", "begun", F.explode(F.sequence(F.greatest("begun", oldest), F.lit(last_week + dt.timedelta(days=6)))).alias("day"))
             .withColumn("accidents", F.lit(0).cast("long")))
    days = (empty.unionByName(daily.filter(F.col("day") >= oldest), allowMissingColumns=True)
            .groupBy("state", "day").agg(F.sum("accidents").alias("accidents"), F.min("begun").alias("begun"))
            .withColumn("week", F.floor(F.datediff("day", F.lit(first_week)) / 7)).withColumn("weekday", F.weekday("day")))
    by_state = Window.partitionBy("state").orderBy("week")
    by_weekday = Window.partitionBy("state", "weekday").orderBy("week")
    weeks_known = F.least(F.lit(LEVEL_WEEKS), F.col("week") - F.floor(F.datediff("begun", F.lit(first_week)) / 7))
    level = F.sum("accidents").over(by_state.rangeBetween(-LEVEL_WEEKS, -1)) / weeks_known
    share = ((F.sum("accidents").over(by_weekday.rangeBetween(-SHARE_WEEKS, -1)) + EVEN_ACCIDENTS)
             / (F.sum("accidents").over(by_state.rangeBetween(-SHARE_WEEKS, -1)) + 7 * EVEN_ACCIDENTS))
    forecast = days.withColumn("predicted", F.when(F.col("week") > F.floor(F.datediff("begun", F.lit(first_week)) / 7), level * share))
    return (forecast.filter((F.col("week") >= 0) & F.col("predicted").isNotNull())
            .select("state", "day", "accidents", "predicted"))

"""Forecasts of each region's weekly trips, with a test on the last full weeks.

The forecast is a mean of recent levels: the last week's count, and the means
of the last 2, 4, 8, 16 and 32 weeks.  How much a level counts for a region
depends on how well it foretold that region's earlier weeks, so steady regions
lean on long means and changing ones on the last weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.timeparts import week_start
from tripspark.sources import read_trips

#: Weeks that a level is the mean of.
LEVELS = (1, 2, 4, 8, 16, 32)
#: Weeks that are forecast, and weeks that the test covers.
AHEAD = 4


def _forecast(before: int) -> Column:
    """The trips expected in each week from ``before`` weeks ago on, from
    the counts of the weeks before that alone."""
    total, weights = F.lit(0.0), F.lit(0.0)
    for k in LEVELS:
        # A forecast can be judged once all the weeks that it covers are over.
        misses = F.coalesce(F.sum(F.when(F.col("ago") > before + AHEAD, F.col(f"miss{k}"))), F.lit(0.0))
        weight = 1 / (1 + misses)
        total += weight * F.max(F.when(F.col("ago") == before + 1, F.col(f"level{k}")))
        weights += weight
    return total / weights


def forecast_weeks(trips: DataFrame) -> DataFrame:
    """``region, week_start, expected_trips, actual_trips`` for the last ``AHEAD``
    full weeks, forecast from the weeks before them, and for the ``AHEAD`` weeks
    from the newest trip's week on, which isn't complete, forecast from all full weeks.

    A region (null is one) needs a trip before the tested weeks.  Trips without
    a time don't count; weeks without trips count as 0 from the region's first
    trip on.  A region has one row per week here, so its size doesn't matter."""
    newest = trips.agg(F.to_date(week_start(F.max("datetime")))).first()[0] or dt.date(1970, 1, 5)
    ago = F.floor(F.datediff(F.lit(newest), F.to_date(week_start("datetime"))) / 7).cast("int")
    counts = (trips.where(F.col("datetime").isNotNull()).groupBy("region", ago.alias("ago"))
              .agg(F.count(F.lit(1)).alias("trips")).where("ago > 0"))

    # Each count also stands for the empty weeks up to the region's next one.
    by_week = Window.partitionBy("region").orderBy(F.desc("ago"))
    weeks = (counts.withColumn("until", F.coalesce(F.lead("ago").over(by_week), F.lit(0)) + 1)
             .withColumn("week", F.explode(F.sequence("ago", "until", F.lit(-1))))
             .select("region", F.col("week").alias("ago"), F.when(F.col("week") == F.col("ago"), F.col("trips")).otherwise(0).alias("trips")))
    levels = weeks.select("*", *(F.avg("trips").over(by_week.rowsBetween(1 - k, 0)).alias(f"level{k}") for k in LEVELS),
                          *(F.lead("trips", h).over(by_week).alias(f"next{h}") for h in range(1, AHEAD + 1)))
    for k in LEVELS:
        levels = levels.withColumn(f"miss{k}", sum((F.col(f"next{h}") - F.col(f"level{k}")) ** 2 for h in range(1, AHEAD + 1)))

    actual = [F.coalesce(F.sum(F.when(F.col("ago") == a, F.col("trips"))), F.lit(0)) for a in range(AHEAD, 0, -1)]
    regions = levels.groupBy("region").agg(
        F.max("ago").alias("first"), _forecast(AHEAD).alias("tested"), _forecast(0).alias("coming"),
        F.array(*actual, *[F.lit(None).cast("bigint")] * AHEAD).alias("actual")).where(F.col("first") > AHEAD)
    monday = F.date_add(F.lit(newest), 7 * (F.col("place") - AHEAD)).cast("timestamp_ntz")
    return (regions.select("*", F.posexplode("actual").alias("place", "actual_trips"))
            .select("region", monday.alias("week_start"),
                    F.when(F.col("place") < AHEAD, F.col("tested")).otherwise(F.col("coming")).alias("expected_trips"), "actual_trips"))


def forecast_weekly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's weekly trips in the coming four weeks, and the same forecast for the last four."""
    return forecast_weeks(read_trips(spark, data_dir))

"""Feeds that fell silent: the longest time without a trip, per datasource."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.timeparts import event_date, hour_of_day, micros
from tripspark.sources import read_trips


def longest_silences(trips: DataFrame) -> DataFrame:
    """Per datasource value (null is one), the longest stretch between
    neighbouring trip times, or between its last trip and the latest trip of
    all: ``silent_from, silent_until, silent_seconds``.  Of equal stretches the
    earliest counts; trips without a time are left out.

    Neighbours are found within each hour first.  Only an hour's first and last
    time then meet those of other hours, so one busy datasource is spread over
    as many tasks as it has hours."""
    dated = trips.where(F.col("datetime").isNotNull()).select("datasource", "datetime")
    latest = dated.agg(F.max("datetime")).first()[0]

    def stretch(start: str, until: str):
        """Sorts before shorter and later ones."""
        return F.struct((micros(start) - micros(until)).alias("minus"), F.col(start).alias("start"), F.col(until).alias("until"))

    hour = ["datasource", "date", "hour"]
    times = dated.distinct().withColumn("date", event_date("datetime")).withColumn("hour", hour_of_day("datetime"))
    hours = (times.withColumn("next", F.lead("datetime").over(Window.partitionBy(*hour).orderBy("datetime")))
             .groupBy(*hour).agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"),
                                 F.min(F.when(F.col("next").isNotNull(), stretch("datetime", "next"))).alias("within")))
    following = F.lead("first").over(Window.partitionBy("datasource").orderBy("first"))
    after = hours.withColumn("next", F.coalesce(following, F.lit(latest).cast("timestamp_ntz")))
    return (after.groupBy("datasource").agg(F.min(F.least("within", stretch("last", "next"))).alias("longest"))
            .select("datasource", F.col("longest.start").alias("silent_from"), F.col("longest.until").alias("silent_until"),
                    F.floor(-F.col("longest.minus") / 1_000_000).cast("long").alias("silent_seconds")))


def datasource_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest silence of each datasource of the stored trips."""
    return longest_silences(read_trips(spark, data_dir))


DATASOURCE_SILENCES_SQL = """
WITH times AS (SELECT DISTINCT datasource, datetime FROM trips WHERE datetime IS NOT NULL),
stretches AS (
  SELECT datasource, datetime AS silent_from,
         coalesce(lead(datetime) OVER (PARTITION BY datasource ORDER BY datetime),
                  (SELECT max(datetime) FROM times)) AS silent_until
  FROM times)
SELECT datasource, silent_from, silent_until, date_diff('microsecond', silent_from, silent_until) // 1000000 AS silent_seconds
FROM stretches
QUALIFY row_number() OVER (PARTITION BY datasource
                           ORDER BY date_diff('microsecond', silent_from, silent_until) DESC, silent_from) = 1
"""

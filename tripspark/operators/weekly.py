"""Weekly counts with the names of the regions counted.

The weekly answers carry a ``regions`` text naming the region of every
counted trip, sorted, repeats kept.  Rather than gather one string per trip
into a single aggregation buffer, trips are first counted per (week,
region) with map-side partial aggregation; the text is then rebuilt from
the distinct names and their counts.  The buffer per week holds one entry
per distinct region, however many trips the week has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.timeparts import week_start


def with_week(trips: DataFrame) -> DataFrame:
    """Trips with a datetime, plus ``week_start`` (Monday 00:00)."""
    return trips.where(F.col("datetime").isNotNull()).withColumn("week_start", week_start("datetime"))


def weekly_counts_with_names(trips: DataFrame, sep: str, distinct_names: bool = False) -> DataFrame:
    """``week_start, weekly_avg_trips, regions`` for trips with a ``week_start``.

    ``weekly_avg_trips`` is the trip count of the week (null regions
    included).  ``regions`` joins the region of every counted trip, sorted
    by code point, with ``sep``; null regions add nothing, and a week with
    only null regions has a null text.  With
    ``distinct_names`` each name appears once.
    """
    per_region = trips.groupBy("week_start", "region").agg(F.count(F.lit(1)).alias("n"))
    per_week = per_region.groupBy("week_start").agg(
        F.sum("n").alias("weekly_avg_trips"),
        F.sort_array(F.collect_list(F.when(F.col("region").isNotNull(),
                                           F.struct("region", "n")))).alias("_names"))
    if distinct_names:
        text = F.array_join(F.transform("_names", lambda x: x["region"]), sep)
    else:
        text = F.array_join(
            F.transform("_names", lambda x: F.array_join(
                F.array_repeat(x["region"], x["n"].cast("int")), sep)), sep)
    text = F.when(F.size("_names") > 0, text)
    return per_week.select("week_start", "weekly_avg_trips", text.alias("regions"))


def weekly_average(trips: DataFrame) -> DataFrame:
    """One row: trips, distinct weeks among them, and trips per week."""
    return trips.agg(F.count(F.lit(1)).alias("trips"),
                     F.count_distinct("week_start").alias("weeks")).select(
        "trips", "weeks",
        F.when(F.col("weeks") > 0, F.col("trips") / F.col("weeks")).alias("weekly_average"))

"""Per-region aggregates: counts, ranks and each region's latest trip.

"Latest" is decided by an aggregate, not a window: the maximum of a struct
whose first fields are the sort key.  That keeps map-side partial
aggregation, so a region holding a third of all trips is reduced in every
task before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_key(*payload: str) -> Column:
    """Sort key of "latest trip": a null datetime counts as latest of all,
    then the greatest datetime, ties to the highest id.  ``payload`` columns
    ride along so that ``max`` returns them from the winning row."""
    return F.struct(F.col("datetime").isNull().alias("_null_time"), F.col("datetime").alias("_time"),
                    F.col("id").alias("_id"), *[F.col(c).alias(c) for c in payload])


def count_by_region(trips: DataFrame) -> DataFrame:
    """``region, region_count``: one row per exact region value, null included."""
    return trips.groupBy("region").agg(F.count(F.lit(1)).alias("region_count"))


def region_summary(trips: DataFrame, *payload: str) -> DataFrame:
    """Per region: trip count and the latest trip (as struct ``latest``)."""
    return trips.groupBy("region").agg(
        F.count(F.lit(1)).alias("region_count"),
        F.max(latest_key(*payload)).alias("latest"))


def rank_regions(counts: DataFrame) -> DataFrame:
    """Add ``region_rank``: 1, 2, ... by count descending, ties by region
    ascending with null first.  Runs over the per-region aggregate, which
    has one row per distinct label, not per trip."""
    order = Window.orderBy(F.col("region_count").desc(), F.col("region").asc_nulls_first())
    return counts.withColumn("region_rank", F.row_number().over(order))


def top_regions(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` busiest regions as a distributed top-k."""
    return counts.orderBy(F.col("region_count").desc(), F.col("region").asc_nulls_first()).limit(n)

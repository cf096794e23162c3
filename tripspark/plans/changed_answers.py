"""Answers given to clients that late trips have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.timeparts import event_date, week_start
from tripspark.sources import read_region_requests, read_trips

#: Arrival of trips that have no load time: after every request.
NEVER = "9999-12-31"


def _numbered(asks: DataFrame, points: DataFrame) -> DataFrame:
    """``region, time, ask, place`` for all distinct rows ``region, time``.  The
    place of a request time (``ask`` 1) is its number within its region, that of
    another time (``ask`` 0) the number of request times before it.  Rows are
    counted by day first, so a busy region is spread over its days."""
    rows = (asks.select("region", "time", F.lit(1).alias("ask")).union(points.select("region", "time", F.lit(0)))
            .distinct().withColumn("day", event_date("time")))
    earlier = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("region", "day").agg(F.sum("ask").alias("asks"))
            .select("region", "day", F.coalesce(F.sum("asks").over(earlier), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("region", "day").orderBy("time", "ask").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("place", F.sum("ask").over(within)).join(days, ["region", "day"])
            .select("region", "time", "ask", (F.col("place") + F.col("earlier")).alias("place")))


def changed_answers(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """``request_id, week_start, trips_told, trips_now`` for the weeks that were
    over when a request came and have got trips since.

    Only trips that arrived after their week ended can change an answer.  They are
    counted by region, week and the last request before they arrived.  Running sums
    of these counts are what each request missed, so work grows with the changed
    answers, not with requests times trips."""
    names = requests.select("request_id", F.col("requested_at").alias("time"), F.explode(F.array_distinct("regions")).alias("region"))
    names = names.where(F.col("region").isNotNull())
    asks = names.select("region", "time").distinct()
    weekly = (trips.where(F.col("datetime").isNotNull()).join(asks.select("region").distinct(), "region", "left_semi")
              .select("region", week_start("datetime").alias("week_start"), F.coalesce("ingested_at", F.lit(NEVER).cast("timestamp_ntz")).alias("arrived")))
    late = (weekly.withColumn("over", F.col("week_start") + F.expr("INTERVAL 7 DAYS")).where("arrived > over")
            .groupBy("region", "week_start", "over", "arrived").agg(F.count(F.lit(1)).alias("n")))

    numbered = _numbered(asks, late.select("region", F.explode(F.array("arrived", "over")).alias("time")))
    place = lambda time, name: numbered.where("ask = 0").select("region", F.col("time").alias(time), F.col("place").alias(name))
    steps = (late.join(place("arrived", "upto"), ["region", "arrived"])
             .groupBy("region", "week_start", "over", "upto").agg(F.sum("n").alias("n"))
             .join(place("over", "before"), ["region", "over"]).where("upto > before"))
    week = Window.partitionBy("region", "week_start").orderBy("upto")
    missed = (steps.withColumn("first", F.coalesce(F.lag("upto").over(week), "before") + 1)
              .withColumn("missed", F.sum("n").over(week.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .select("region", "week_start", "missed", F.explode(F.sequence("first", "upto")).alias("place"))
              .join(numbered.where("ask = 1").select("region", "place", "time"), ["region", "place"]))
    changed = names.join(missed, ["region", "time"]).groupBy("request_id", "week_start").agg(F.sum("missed").alias("missed"))

    totals = weekly.groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("trips"))
    return (changed.join(names.select("request_id", "region"), "request_id").join(totals, ["region", "week_start"])
            .groupBy("request_id", "week_start", "missed").agg(F.sum("trips").alias("trips_now"))
            .select("request_id", "week_start", (F.col("trips_now") - F.col("missed")).alias("trips_told"), "trips_now"))


def changed_region_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged region requests whose weekly counts late trips have changed."""
    return changed_answers(read_region_requests(spark, data_dir), read_trips(spark, data_dir))


CHANGED_REGION_ANSWERS_SQL = """
WITH names AS (SELECT DISTINCT request_id, requested_at, unnest(regions) AS region FROM region_requests),
weekly AS (SELECT *, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start FROM trips WHERE datetime IS NOT NULL)
SELECT request_id, week_start, count(*) FILTER (WHERE ingested_at <= requested_at) AS trips_told, count(*) AS trips_now
FROM names JOIN weekly USING (region)
WHERE week_start + INTERVAL 7 DAYS <= requested_at
GROUP BY request_id, week_start HAVING trips_told < trips_now
"""

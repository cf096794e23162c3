"""Reports over the stored trips: counts, ranks, latest trips, time profiles.

Every job is a function of ``(spark, data_dir)`` returning a lazy
DataFrame.  Region and datasource labels are compared exactly (case, blanks
and Unicode form all count) and a null label is a value of its own.  Each
``*_SQL`` constant states the same result in plain SQL over a ``trips``
view; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.functions.geo import with_geodesic_distance
from tripspark.functions.timeparts import day_of_week, event_date, hour_of_day, week_start
from tripspark.operators import regions as R
from tripspark.sources import read_trips


def count_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored trips; the smoke check after every load."""
    return read_trips(spark, data_dir).agg(F.count(F.lit(1)).alias("trips"))


COUNT_TRIPS_SQL = "SELECT count(*) AS trips FROM trips"


def count_trips_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per exact region value, null and empty string included."""
    return R.count_by_region(read_trips(spark, data_dir))


COUNT_TRIPS_BY_REGION_SQL = "SELECT region, count(*) AS region_count FROM trips GROUP BY region"


def rank_regions_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions numbered from busiest to quietest, ties by name, null first."""
    ranked = R.rank_regions(R.count_by_region(read_trips(spark, data_dir)))
    return ranked.select("region", "region_count", F.col("region_rank").cast("int"))


RANK_REGIONS_BY_TRIPS_SQL = """
SELECT region, count(*) AS region_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, region ASC NULLS FIRST) AS INTEGER) AS region_rank
FROM trips GROUP BY region
"""


def latest_trip_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent trip of every non-null region (a null datetime counts
    as latest; ties go to the highest id)."""
    trips = read_trips(spark, data_dir).where(F.col("region").isNotNull())
    payload = ["datasource", "origin_lon", "origin_lat", "destination_lon", "destination_lat"]
    summary = R.region_summary(trips, *payload)
    return summary.select(
        "region", F.col("latest._id").alias("id"), F.col("latest._time").alias("datetime"),
        *[F.col(f"latest.{c}").alias(c) for c in payload])


LATEST_TRIP_PER_REGION_SQL = """
SELECT region, id, datetime, datasource, origin_lon, origin_lat, destination_lon, destination_lat
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY datetime DESC NULLS FIRST, id DESC) AS rn
      FROM trips WHERE region IS NOT NULL) WHERE rn = 1
"""


def top_regions_latest_datasource(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """For each of the ``n`` busiest regions, the datasource and time of its
    latest trip and the region's trip count.

    One aggregation yields both the count and the latest trip of every
    region; the ranking then runs over that small per-region result.  A
    null region may take a rank but yields no row.
    """
    summary = R.region_summary(read_trips(spark, data_dir), "datasource")
    top = R.top_regions(summary, n)
    return (top.where(F.col("region").isNotNull())
            .select("region", F.col("latest.datasource").alias("datasource"),
                    F.col("latest._time").alias("datetime"), "region_count"))


TOP_REGIONS_LATEST_DATASOURCE_SQL = """
WITH ranked AS (
  SELECT region, count(*) AS region_count,
         row_number() OVER (ORDER BY count(*) DESC, region ASC NULLS FIRST) AS region_rank
  FROM trips GROUP BY region),
latest AS (
  SELECT region, datasource, datetime,
         row_number() OVER (PARTITION BY region ORDER BY datetime DESC NULLS FIRST, id DESC) AS rn
  FROM trips)
SELECT r.region, l.datasource, l.datetime, r.region_count
FROM ranked r JOIN latest l ON l.region = r.region AND l.rn = 1
WHERE r.region_rank <= 2
"""


def latest_datasource_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest-regions report for every non-null region with its rank."""
    trips = read_trips(spark, data_dir).where(F.col("region").isNotNull())
    ranked = R.rank_regions(R.region_summary(trips, "datasource"))
    return ranked.select("region", F.col("region_rank").cast("int"),
                         F.col("latest.datasource").alias("datasource"),
                         F.col("latest._time").alias("datetime"), "region_count")


LATEST_DATASOURCE_ALL_REGIONS_SQL = """
WITH ranked AS (
  SELECT region, count(*) AS region_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS region_rank
  FROM trips WHERE region IS NOT NULL GROUP BY region),
latest AS (
  SELECT region, datasource, datetime,
         row_number() OVER (PARTITION BY region ORDER BY datetime DESC NULLS FIRST, id DESC) AS rn
  FROM trips WHERE region IS NOT NULL)
SELECT r.region, r.region_rank, l.datasource, l.datetime, r.region_count
FROM ranked r JOIN latest l ON l.region = r.region AND l.rn = 1
"""


def regions_for_datasource(spark: SparkSession, data_dir: str,
                           datasource: str = "cheap_mobile") -> DataFrame:
    """Regions in which one datasource reports trips, largest count first.
    The datasource is matched exactly; the filter reaches the Parquet scan."""
    trips = read_trips(spark, data_dir).where(F.col("datasource") == F.lit(datasource))
    return (R.count_by_region(trips)
            .orderBy(F.col("region_count").desc(), F.col("region").asc_nulls_first()))


REGIONS_FOR_DATASOURCE_SQL = """
SELECT region, count(*) AS region_count FROM trips WHERE datasource = 'cheap_mobile'
GROUP BY region ORDER BY region_count DESC, region ASC NULLS FIRST
"""


def region_datasource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts for every (region, datasource) pair that occurs."""
    return (read_trips(spark, data_dir).groupBy("region", "datasource")
            .agg(F.count(F.lit(1)).alias("trips")))


REGION_DATASOURCE_COUNTS_SQL = """
SELECT region, datasource, count(*) AS trips FROM trips GROUP BY region, datasource
"""


def datasource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per datasource: trips, distinct regions, first and last trip time and
    the last load time."""
    return (read_trips(spark, data_dir).groupBy("datasource").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("region").alias("regions"),
        F.min("datetime").alias("first_trip"),
        F.max("datetime").alias("last_trip"),
        F.max("ingested_at").alias("last_ingested")))


DATASOURCE_ACTIVITY_SQL = """
SELECT datasource, count(*) AS trips, count(DISTINCT region) AS regions,
       min(datetime) AS first_trip, max(datetime) AS last_trip, max(ingested_at) AS last_ingested
FROM trips GROUP BY datasource
"""


def weekly_trips_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trip counts for each region separately."""
    trips = read_trips(spark, data_dir).where(F.col("datetime").isNotNull())
    return (trips.groupBy("region", week_start("datetime").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("trips")))


WEEKLY_TRIPS_PER_REGION_SQL = """
SELECT region, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start, count(*) AS trips
FROM trips WHERE datetime IS NOT NULL GROUP BY ALL
"""


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per region by day of week (1 = Monday) and hour of day."""
    trips = read_trips(spark, data_dir).where(F.col("datetime").isNotNull())
    return (trips.groupBy("region", day_of_week("datetime").alias("day_of_week"),
                          hour_of_day("datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips")))


HOURLY_TRIP_PROFILE_SQL = """
SELECT region, CAST(isodow(datetime) AS INTEGER) AS day_of_week,
       CAST(hour(datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
FROM trips WHERE datetime IS NOT NULL GROUP BY ALL
"""


def daily_trips_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip counts per region with the number of distinct datasources."""
    trips = read_trips(spark, data_dir).where(F.col("datetime").isNotNull())
    return (trips.groupBy("region", event_date("datetime").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("datasource").alias("datasources")))


DAILY_TRIPS_BY_REGION_SQL = """
SELECT region, CAST(datetime AS DATE) AS trip_date, count(*) AS trips,
       count(DISTINCT datasource) AS datasources
FROM trips WHERE datetime IS NOT NULL GROUP BY ALL
"""


def trip_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's date, hour of day and week start (nulls for a null time)."""
    return read_trips(spark, data_dir).select(
        "id", event_date("datetime").alias("date_of_event"),
        hour_of_day("datetime").alias("hour_of_day"), week_start("datetime").alias("week_start"))


TRIP_TIME_PARTS_SQL = """
SELECT id, CAST(datetime AS DATE) AS date_of_event, CAST(hour(datetime) AS INTEGER) AS hour_of_day,
       CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start
FROM trips
"""

CONTENT_COLUMNS = ["region", "origin_lon", "origin_lat", "destination_lon", "destination_lat",
                   "datetime", "datasource"]


def duplicate_trip_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content groups (all fields but the ids and load time equal, nulls
    equal) holding two or more trips."""
    groups = read_trips(spark, data_dir).groupBy(*CONTENT_COLUMNS).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_id", "last_id", "copies")


DUPLICATE_TRIP_CONTENTS_SQL = """
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies FROM trips
GROUP BY region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource
HAVING count(*) >= 2
"""


@F.pandas_udf(T.StringType())
def normalized_label(labels: pd.Series) -> pd.Series:
    """NFC, stripped of surrounding white space, lower-cased."""
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def region_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw region labels that collapse to the same normalized form.

    Trips are first reduced to one row per distinct raw label, so the
    Python normalization runs over labels, not over trips.
    """
    labels = (read_trips(spark, data_dir).where(F.col("region").isNotNull())
              .groupBy("region").agg(F.count(F.lit(1)).alias("trips"))
              .withColumn("normalized", normalized_label("region")))
    per_form = Window.partitionBy("normalized")
    return (labels.withColumn("_variants", F.count(F.lit(1)).over(per_form))
            .where(F.col("_variants") >= 2)
            .select("region", "normalized", "trips"))


def reconciled_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per reconciled region label: labels that differ only by case,
    surrounding blanks or Unicode form are counted together under their
    normalized form, with the number of raw variants folded in.  Trips
    are reduced to one row per raw label before the Python normalization."""
    labels = (read_trips(spark, data_dir).where(F.col("region").isNotNull())
              .groupBy("region").agg(F.count(F.lit(1)).alias("trips"))
              .withColumn("normalized", normalized_label("region")))
    return labels.groupBy("normalized").agg(F.sum("trips").cast("bigint").alias("trips"),
                                            F.count(F.lit(1)).alias("variants"))


def late_trips_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip week: trips, trips stored more than 24 h after they started,
    and the worst delay in whole seconds (rounded down)."""
    trips = read_trips(spark, data_dir).where(F.col("datetime").isNotNull())
    delay_us = F.expr("timestampdiff(MICROSECOND, datetime, ingested_at)")
    return (trips.groupBy(week_start("datetime").alias("week_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(delay_us > F.lit(86_400_000_000), True)).alias("late_trips"),
        F.floor(F.max(delay_us) / F.lit(1_000_000.0)).cast("bigint").alias("max_delay_seconds")))


LATE_TRIPS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start, count(*) AS trips,
       count(*) FILTER (WHERE date_diff('microsecond', datetime, ingested_at) > 86400000000) AS late_trips,
       CAST(floor(max(date_diff('microsecond', datetime, ingested_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM trips WHERE datetime IS NOT NULL GROUP BY 1
"""


def route_cells(trips: DataFrame) -> DataFrame:
    """The route of each trip with both points: four one-hundredth-degree cells."""
    cell = lambda c: F.floor(F.col(c) * F.lit(100.0)).cast("int")
    return (trips.where(F.col("origin_lon").isNotNull() & F.col("origin_lat").isNotNull()
                        & F.col("destination_lon").isNotNull() & F.col("destination_lat").isNotNull())
            .select(cell("origin_lon").alias("origin_lon_cell"), cell("origin_lat").alias("origin_lat_cell"),
                    cell("destination_lon").alias("destination_lon_cell"),
                    cell("destination_lat").alias("destination_lat_cell")))


ROUTE_KEYS = ["origin_lon_cell", "origin_lat_cell", "destination_lon_cell", "destination_lat_cell"]


def top_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most travelled routes between 0.01-degree cells, exactly.
    Counts are partially aggregated in every task; the top-k is taken
    without a global sort."""
    counts = route_cells(read_trips(spark, data_dir)).groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"))
    return counts.orderBy(F.col("trips").desc(), *ROUTE_KEYS).limit(k)


TOP_ROUTES_SQL = """
SELECT CAST(floor(100 * origin_lon) AS INTEGER) AS origin_lon_cell,
       CAST(floor(100 * origin_lat) AS INTEGER) AS origin_lat_cell,
       CAST(floor(100 * destination_lon) AS INTEGER) AS destination_lon_cell,
       CAST(floor(100 * destination_lat) AS INTEGER) AS destination_lat_cell,
       count(*) AS trips
FROM trips
WHERE origin_lon IS NOT NULL AND origin_lat IS NOT NULL
  AND destination_lon IS NOT NULL AND destination_lat IS NOT NULL
GROUP BY ALL ORDER BY trips DESC, 1, 2, 3, 4 LIMIT 20
"""


def trip_lengths(trips: DataFrame) -> DataFrame:
    """Trips with both points, plus ``distance_m``: the origin-destination
    geodesic distance on the WGS84 ellipsoid."""
    both = trips.where(F.col("origin_lon").isNotNull() & F.col("origin_lat").isNotNull()
                       & F.col("destination_lon").isNotNull() & F.col("destination_lat").isNotNull())
    return with_geodesic_distance(both.select("region", "origin_lon", "origin_lat",
                                              "destination_lon", "destination_lat"),
                                  "origin_lon", "origin_lat", "destination_lon", "destination_lat",
                                  "distance_m")


def trip_distance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: trips with both points, mean and longest trip distance."""
    return trip_lengths(read_trips(spark, data_dir)).groupBy("region").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("distance_m").alias("mean_distance_m"),
        F.max("distance_m").alias("max_distance_m"))

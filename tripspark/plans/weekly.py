"""Weekly trip counts for an area: a bounding box or a list of regions.

A week starts on Monday 00:00; trips with a null datetime are left out.
``weekly_avg_trips`` is the trip count of the week: the web service this
mirrors divided each week's count by the number of distinct weeks in that
same group, which is always 1.  ``weekly_average_in_box`` and
``weekly_average_by_regions`` give the true average over weeks with trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.timeparts import iso_text
from tripspark.operators.box import Box, mark_trips_in_box
from tripspark.operators.export import json_document, write_document
from tripspark.operators.weekly import weekly_average, weekly_counts_with_names, with_week
from tripspark.session import new_run_dir
from tripspark.sources import read_trips

# The box of the service's sample request: (min_lon, min_lat, max_lon, max_lat).
SAMPLE_BOX = (-120.0, -30.0, 50.0, 70.0)
# The region list of the weekly-by-regions examples; the third name is in
# composed Unicode form (NFC).
SAMPLE_REGIONS = ["Valmora", "Sant'Orvieno", "S\u00e3o Quirin\u00e9"]


def trips_in_box(spark: SparkSession, data_dir: str, box: tuple = SAMPLE_BOX,
                 edges: str = "geodesic") -> DataFrame:
    """Trips starting or ending inside the box, each once, with which end is
    inside.  A plain range pre-filter on each end reaches the Parquet scan."""
    checked = Box.checked(*box, edges=edges)
    return mark_trips_in_box(read_trips(spark, data_dir), checked, edges).select(
        "id", "origin_inside", "destination_inside")


def weekly_box_counts(trips: DataFrame, box: Box, edges: str) -> DataFrame:
    return weekly_counts_with_names(with_week(mark_trips_in_box(trips, box, edges)), ",")


def weekly_trips_in_box(spark: SparkSession, data_dir: str, box: tuple = SAMPLE_BOX,
                        edges: str = "geodesic", limit: int = 100) -> DataFrame:
    """Per week: trips starting or ending in the box, their region names and
    the box centre; the ``limit`` newest weeks, newest first."""
    checked = Box.checked(*box, edges=edges)
    lon, lat = checked.centre
    weekly = weekly_box_counts(read_trips(spark, data_dir), checked, edges)
    return (weekly.select("regions", F.lit(lon).alias("bounding_box_longitude"),
                          F.lit(lat).alias("bounding_box_latitude"), "week_start", "weekly_avg_trips")
            .orderBy(F.col("week_start").desc()).limit(limit))


def weekly_trips_in_box_planar(spark: SparkSession, data_dir: str, box: tuple = SAMPLE_BOX,
                               limit: int = 100) -> DataFrame:
    """The weekly box query with straight latitude edges."""
    return weekly_trips_in_box(spark, data_dir, box, edges="planar", limit=limit)


def _box_sql(lon: str, lat: str, box=SAMPLE_BOX) -> str:
    lo_lon, lo_lat, hi_lon, hi_lat = box
    mid, half = (lo_lon + hi_lon) / 2, (hi_lon - lo_lon) / 2
    k = f"cos(radians({lon} - ({mid}))) / cos(radians({half}))"
    return (f"coalesce({lon} BETWEEN {lo_lon} AND {hi_lon} AND {k} * tan(radians({lo_lat})) <= tan(radians({lat}))"
            f" AND tan(radians({lat})) <= {k} * tan(radians({hi_lat})), false)")


TRIPS_IN_BOX_SQL = f"""
SELECT id, {_box_sql('origin_lon', 'origin_lat')} AS origin_inside,
       {_box_sql('destination_lon', 'destination_lat')} AS destination_inside
FROM trips
WHERE {_box_sql('origin_lon', 'origin_lat')} OR {_box_sql('destination_lon', 'destination_lat')}
"""

WEEKLY_TRIPS_IN_BOX_SQL = f"""
SELECT string_agg(region, ',' ORDER BY region) AS regions, -35.0 AS bounding_box_longitude,
       20.0 AS bounding_box_latitude, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start,
       count(*) AS weekly_avg_trips
FROM trips
WHERE datetime IS NOT NULL
  AND ({_box_sql('origin_lon', 'origin_lat')} OR {_box_sql('destination_lon', 'destination_lat')})
GROUP BY week_start ORDER BY week_start DESC LIMIT 100
"""

WEEKLY_TRIPS_IN_BOX_PLANAR_SQL = """
SELECT string_agg(region, ',' ORDER BY region) AS regions, -35.0 AS bounding_box_longitude,
       20.0 AS bounding_box_latitude, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start,
       count(*) AS weekly_avg_trips
FROM trips
WHERE datetime IS NOT NULL
  AND ((origin_lon BETWEEN -120 AND 50 AND origin_lat BETWEEN -30 AND 70)
       OR (destination_lon BETWEEN -120 AND 50 AND destination_lat BETWEEN -30 AND 70))
GROUP BY week_start ORDER BY week_start DESC LIMIT 100
"""


def weekly_average_in_box(spark: SparkSession, data_dir: str, box: tuple = SAMPLE_BOX,
                          edges: str = "geodesic") -> DataFrame:
    """Trips starting or ending in the box, divided by the weeks that have any."""
    checked = Box.checked(*box, edges=edges)
    return weekly_average(with_week(mark_trips_in_box(read_trips(spark, data_dir), checked, edges)))


WEEKLY_AVERAGE_IN_BOX_SQL = f"""
SELECT count(*) AS trips, count(DISTINCT date_trunc('week', datetime)) AS weeks,
       CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT date_trunc('week', datetime)) END AS weekly_average
FROM trips
WHERE datetime IS NOT NULL
  AND ({_box_sql('origin_lon', 'origin_lat')} OR {_box_sql('destination_lon', 'destination_lat')})
"""


def trips_in_regions(trips: DataFrame, regions: list[str]) -> DataFrame:
    """Trips whose region equals a listed name exactly (values are literals,
    never pasted into SQL text)."""
    names = sorted({r for r in regions if r is not None})
    return trips.where(F.col("region").isin(names))


def weekly_trips_by_regions(spark: SparkSession, data_dir: str,
                            regions: list[str] | None = SAMPLE_REGIONS) -> DataFrame:
    """Per week: trips in the listed regions pooled together, with their
    region names; all weeks, newest first.  ``None`` means every region."""
    trips = read_trips(spark, data_dir)
    if regions is not None:
        trips = trips_in_regions(trips, regions)
    weekly = weekly_counts_with_names(with_week(trips), ", ")
    return weekly.select("regions", "week_start", "weekly_avg_trips").orderBy(F.col("week_start").desc())


def weekly_trips_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, all trips pooled over every region (null included)."""
    return weekly_trips_by_regions(spark, data_dir, None)


def weekly_trips_by_regions_distinct(spark: SparkSession, data_dir: str,
                                     regions: list[str] = SAMPLE_REGIONS) -> DataFrame:
    """The weekly regions query naming each week's regions once."""
    trips = trips_in_regions(read_trips(spark, data_dir), regions)
    weekly = weekly_counts_with_names(with_week(trips), ", ", distinct_names=True)
    return weekly.select("regions", "week_start", "weekly_avg_trips").orderBy(F.col("week_start").desc())


def weekly_average_by_regions(spark: SparkSession, data_dir: str,
                              regions: list[str] = SAMPLE_REGIONS) -> DataFrame:
    """Trips in the listed regions divided by the weeks that have any."""
    return weekly_average(with_week(trips_in_regions(read_trips(spark, data_dir), regions)))


_REGION_LIST_SQL = "('Valmora', 'Sant''Orvieno', 'S\u00e3o Quirin\u00e9')"

WEEKLY_TRIPS_BY_REGIONS_SQL = f"""
SELECT string_agg(region, ', ' ORDER BY region) AS regions,
       CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start, count(*) AS weekly_avg_trips
FROM trips WHERE datetime IS NOT NULL AND region IN {_REGION_LIST_SQL}
GROUP BY week_start ORDER BY week_start DESC
"""

WEEKLY_TRIPS_ALL_REGIONS_SQL = """
SELECT string_agg(region, ', ' ORDER BY region) AS regions,
       CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start, count(*) AS weekly_avg_trips
FROM trips WHERE datetime IS NOT NULL
GROUP BY week_start ORDER BY week_start DESC
"""

WEEKLY_TRIPS_BY_REGIONS_DISTINCT_SQL = f"""
SELECT string_agg(DISTINCT region, ', ' ORDER BY region) AS regions,
       CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start, count(*) AS weekly_avg_trips
FROM trips WHERE datetime IS NOT NULL AND region IN {_REGION_LIST_SQL}
GROUP BY week_start ORDER BY week_start DESC
"""

WEEKLY_AVERAGE_BY_REGIONS_SQL = f"""
SELECT count(*) AS trips, count(DISTINCT date_trunc('week', datetime)) AS weeks,
       CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT date_trunc('week', datetime)) END AS weekly_average
FROM trips WHERE datetime IS NOT NULL AND region IN {_REGION_LIST_SQL}
"""


def weekly_trips_in_box_json(spark: SparkSession, data_dir: str, box: tuple = SAMPLE_BOX,
                             folder: str | None = None) -> DataFrame:
    """The weekly box answer as the service's JSON document, written to a
    results folder and read back.  ``weekly_avg_trips`` is a float."""
    rows = weekly_trips_in_box(spark, data_dir, box)
    doc = json_document(rows, [F.col("week_start").desc()], [
        F.col("regions"), F.col("bounding_box_longitude"), F.col("bounding_box_latitude"),
        iso_text("week_start").alias("week_start"),
        F.col("weekly_avg_trips").cast("double").alias("weekly_avg_trips")])
    return write_document(spark, doc, folder or new_run_dir(spark, "weekly_trips_in_box_json"))


def weekly_trips_by_regions_json(spark: SparkSession, data_dir: str,
                                 regions: list[str] = SAMPLE_REGIONS,
                                 folder: str | None = None) -> DataFrame:
    """The weekly regions answer as the service's JSON document."""
    rows = weekly_trips_by_regions(spark, data_dir, regions)
    doc = json_document(rows, [F.col("week_start").desc()], [
        F.col("regions"), iso_text("week_start").alias("week_start"),
        F.col("weekly_avg_trips").cast("double").alias("weekly_avg_trips")])
    return write_document(spark, doc, folder or new_run_dir(spark, "weekly_trips_by_regions_json"))

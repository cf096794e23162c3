"""Regions for trips that arrived without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators.nearest import nearest_points
from tripspark.sources import read_trips


def label_from_nearest(trips: DataFrame) -> DataFrame:
    """One row per trip without a region (null, empty or blank) that has an
    origin: ``id``, the ``region`` of the labelled trip that starts nearest,
    that trip's id and the distance.  Of several trips from one place, that
    with the least id is the neighbour."""
    blank = F.coalesce(F.col("region"), F.lit("")).rlike(r"(?U)^\s*\z")
    started = trips.where("origin_lon is not null and origin_lat is not null")
    # One place has one pair of coordinates, also on the antimeridian and at the poles.
    lon = F.when(F.abs("origin_lat") == 90, 0.0).when(F.col("origin_lon") == 180, -180.0).otherwise(F.col("origin_lon"))
    places = started.select("id", lon.alias("lon"), F.col("origin_lat").alias("lat"), blank.alias("blank"))
    labelled = places.where(~F.col("blank")).groupBy("lon", "lat").agg(F.min("id").alias("id"))
    near = nearest_points(places.where("blank").select("id", "lon", "lat"), labelled.select("id", "lon", "lat"))
    labels = trips.select(F.col("id").alias("neighbour_id"), "region")
    return near.join(labels, "neighbour_id").select("id", "region", "neighbour_id", "distance_m")


def fill_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing regions of all stored trips, each with the trip it was taken from."""
    return label_from_nearest(read_trips(spark, data_dir))

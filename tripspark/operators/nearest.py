"""Exact nearest-neighbour join of points on the Earth, however far apart.

The Earth lies in a cube, which is cut into 64 smaller ones, and so on down to
``FINEST_M`` metres.  Only cubes that hold points are kept.  All searches go
down together, one join per level: from each cube that may still hold the
nearest point to the cubes inside it.  A cube that holds a point gives an upper
bound on the distance to the nearest, by its farthest corner.  Cubes that begin
beyond the lowest such bound are left out.  So a search keeps a few cubes at
each level whether the nearest point is next door or an ocean away, and none
ever meets all points of a city.

Distances here are straight lines through the Earth.  They order points almost
as geodesic distances do; ``SLACK`` covers the difference, and the last few
candidates are compared by their geodesic distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions.geo import ecef, geodesic_distance
from tripspark.session import ensure_checkpoint_dir

FINEST_M = 16
#: Levels below the whole cube, which has 4**LEVELS of the finest to a side: 16,777 km.
LEVELS = 10
#: At equal geodesic distance, straight lines differ by less than 2% on the ellipsoid.
SLACK = 1.02 ** 2

_AXES = ("x", "y", "z")


def _add(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _with_cubes(points: DataFrame) -> DataFrame:
    """``points`` with their coordinates ``x, y, z`` in metres and finest cube ``cx, cy, cz``."""
    placed = points.select("*", *[c.alias(a) for c, a in zip(ecef("lon", "lat"), _AXES)])
    half = FINEST_M * 4 ** LEVELS // 2
    return placed.select("*", *[F.floor((F.col(a) + half) / FINEST_M).alias(f"c{a}") for a in _AXES])


def nearest_points(searches: DataFrame, points: DataFrame) -> DataFrame:
    """For each search ``id, lon, lat``, the nearest of ``points`` (``id, lon,
    lat``, one per place): ``id, neighbour_id, distance_m``.  No points give no
    rows."""
    ensure_checkpoint_dir(points.sparkSession)
    cube = [f"c{a}" for a in _AXES]
    points = _with_cubes(points).checkpoint()
    up = F.col("level") * 2
    cubes = (points.select(*cube).distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
             .select("level", *[F.call_function("shiftright", c, up.cast("int")).alias(c) for c in cube]).distinct().checkpoint())

    half = float(FINEST_M * 4 ** LEVELS // 2)
    open_ = searches.select("id", *[c.alias(f"q{a}") for c, a in zip(ecef("lon", "lat"), _AXES)], *[F.lit(0).cast("long").alias(c) for c in cube])
    per_search = Window.partitionBy("id")
    for level in range(LEVELS - 1, -1, -1):
        side = float(FINEST_M * 4 ** level)
        inner = cubes.where(F.col("level") == level).select(*[F.col(c).alias(f"i{c}") for c in cube],
                                                           *[F.shiftright(c, 2).alias(c) for c in cube])
        start = {a: F.col(f"ic{a}") * side - half for a in _AXES}
        gap = lambda a: F.greatest(F.lit(0.0), start[a] - F.col(f"q{a}"), F.col(f"q{a}") - start[a] - side)
        reach = lambda a: F.greatest(F.abs(start[a] - F.col(f"q{a}")), F.abs(start[a] + side - F.col(f"q{a}")))
        open_ = (open_.join(inner, cube)
                 .withColumn("least", _add([gap(a) * gap(a) for a in _AXES]))
                 .withColumn("bound", F.min(_add([reach(a) * reach(a) for a in _AXES])).over(per_search))
                 .where(F.col("least") <= F.col("bound") * SLACK)
                 .select("id", *[f"q{a}" for a in _AXES], *[F.col(f"ic{a}").alias(f"c{a}") for a in _AXES]))

    chord = _add([(F.col(a) - F.col(f"q{a}")) * (F.col(a) - F.col(f"q{a}")) for a in _AXES])
    found = open_.join(points.withColumnsRenamed({"id": "neighbour_id", "lon": "to_lon", "lat": "to_lat"}), cube)
    found = (found.withColumn("chord", chord).withColumn("bound", F.min("chord").over(per_search))
             .where(F.col("chord") <= F.col("bound") * SLACK).select("id", "neighbour_id", "to_lon", "to_lat"))
    metres = geodesic_distance("lon", "lat", "to_lon", "to_lat")
    measured = found.join(searches, "id").select("id", F.struct(metres.alias("distance_m"), "neighbour_id").alias("found"))
    return (measured.groupBy("id").agg(F.min("found").alias("found"))
            .select("id", "found.neighbour_id", "found.distance_m"))

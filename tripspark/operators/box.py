"""Bounding boxes: checking them, and finding the trips they hold.

Edges are great circles by default ("geodesic"): the stored points are
geographic, and a box drawn between four corners on the globe has curved
latitude edges.  "planar" boxes compare latitude directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.functions.geo import geodesic_box_lat_range, in_geodesic_box, in_planar_box

EDGES = ("geodesic", "planar")


@dataclass(frozen=True)
class Box:
    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    @classmethod
    def checked(cls, min_lon, min_lat, max_lon, max_lat, edges: str = "geodesic") -> "Box":
        """Order each axis low to high; refuse boxes great-circle edges cannot
        describe (180 degrees wide or more, or touching a pole)."""
        if edges not in EDGES:
            raise ValueError(f"edges must be one of {EDGES}")
        if any(v is None for v in (min_lon, min_lat, max_lon, max_lat)):
            raise ValueError("a bound is missing")
        lo_lon, hi_lon = sorted((float(min_lon), float(max_lon)))
        lo_lat, hi_lat = sorted((float(min_lat), float(max_lat)))
        if edges == "geodesic":
            if hi_lon - lo_lon >= 180:
                raise ValueError("a geodesic box must be narrower than 180 degrees of longitude")
            if abs(lo_lat) >= 90 or abs(hi_lat) >= 90:
                raise ValueError("a geodesic box cannot reach a pole")
        return cls(lo_lon, lo_lat, hi_lon, hi_lat)

    @property
    def centre(self) -> tuple[float, float]:
        return (self.min_lon + self.max_lon) / 2, (self.min_lat + self.max_lat) / 2

    def contains(self, lon, lat, edges: str = "geodesic") -> Column:
        """Exact containment, boundary inside, null points outside."""
        if edges == "planar":
            return in_planar_box(lon, lat, self.min_lon, self.min_lat, self.max_lon, self.max_lat)
        return in_geodesic_box(lon, lat, self.min_lon, self.min_lat, self.max_lon, self.max_lat)

    def prefilter(self, lon, lat, edges: str = "geodesic") -> Column:
        """Plain range test implied by containment, for Parquet pushdown."""
        lat_lo, lat_hi = ((self.min_lat, self.max_lat) if edges == "planar"
                          else geodesic_box_lat_range(self.min_lon, self.min_lat, self.max_lon, self.max_lat))
        return (F.col(lon).between(self.min_lon, self.max_lon)
                & F.col(lat).between(lat_lo, lat_hi))


def mark_trips_in_box(trips: DataFrame, box: Box, edges: str = "geodesic") -> DataFrame:
    """Trips with at least one end in ``box``, each once, plus
    ``origin_inside`` and ``destination_inside``."""
    pre = (box.prefilter("origin_lon", "origin_lat", edges)
           | box.prefilter("destination_lon", "destination_lat", edges))
    marked = trips.where(pre).select(
        "*",
        F.coalesce(box.contains("origin_lon", "origin_lat", edges), F.lit(False)).alias("origin_inside"),
        F.coalesce(box.contains("destination_lon", "destination_lat", edges),
                   F.lit(False)).alias("destination_inside"))
    return marked.where(F.col("origin_inside") | F.col("destination_inside"))


def box_status(min_lon, min_lat, max_lon, max_lat) -> Column:
    """Why a logged box request can or cannot be answered with great-circle
    edges: the first of null_bound, too_wide, pole, swapped, else ok."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (min_lon, min_lat, max_lon, max_lat)]
    lo_lon, lo_lat, hi_lon, hi_lat = cols
    any_null = lo_lon.isNull() | lo_lat.isNull() | hi_lon.isNull() | hi_lat.isNull()
    width = F.greatest(lo_lon, hi_lon) - F.least(lo_lon, hi_lon)
    pole = F.abs(lo_lat).isin(90.0) | F.abs(hi_lat).isin(90.0)
    return (F.when(any_null, "null_bound")
            .when(width >= 180, "too_wide")
            .when(pole, "pole")
            .when((lo_lon > hi_lon) | (lo_lat > hi_lat), "swapped")
            .otherwise("ok"))


def ordered_bounds(min_lon, min_lat, max_lon, max_lat) -> list[Column]:
    """Each axis ordered low to high; all null if any bound is null."""
    lo_lon, lo_lat, hi_lon, hi_lat = (F.col(c) if isinstance(c, str) else c
                                      for c in (min_lon, min_lat, max_lon, max_lat))
    complete = lo_lon.isNotNull() & lo_lat.isNotNull() & hi_lon.isNotNull() & hi_lat.isNotNull()
    return [F.when(complete, F.least(lo_lon, hi_lon)).alias("min_lon"),
            F.when(complete, F.least(lo_lat, hi_lat)).alias("min_lat"),
            F.when(complete, F.greatest(lo_lon, hi_lon)).alias("max_lon"),
            F.when(complete, F.greatest(lo_lat, hi_lat)).alias("max_lat")]

"""Geodesy on the WGS84 ellipsoid as built-in Spark column expressions.

Points are (longitude, latitude) in degrees.  Three tools:

- Earth-centred Cartesian coordinates (``ecef``).  The straight-line chord
  between two such points is within a micrometre of the geodesic distance at
  1 km, so "within r metres" becomes "chord squared at most c(r) squared",
  with c(r) the chord of an arc of length r.  No trigonometry per pair, no
  special case at the poles or across the antimeridian.
- The geodesic distance itself (``geodesic_distance``), by Vincenty's
  inverse formula (Survey Review 23(176), 1975), iterated to convergence
  in NumPy over Arrow batches.
- The bounding-box test with great-circle edges (``in_geodesic_box``) and
  the planar one (``in_planar_box``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# Mean Earth radius (m), used only to turn an arc length into a chord.
MEAN_RADIUS = 6371008.8


def chord_for_arc(metres: float) -> float:
    """Chord length of an arc of ``metres`` on the mean sphere."""
    return 2 * MEAN_RADIUS * math.sin(metres / (2 * MEAN_RADIUS))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ecef(lon, lat) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a geodetic point."""
    lon, lat = _col(lon), _col(lat)
    phi, lam = F.radians(lat), F.radians(lon)
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1 - WGS84_E2) * sin_phi
    return x, y, z


def chord_squared(a: tuple, b: tuple) -> Column:
    """Squared straight-line distance between two ``ecef`` triples."""
    dx, dy, dz = (_col(a[i]) - _col(b[i]) for i in range(3))
    return dx * dx + dy * dy + dz * dz


def within_chord(a: tuple, b: tuple, radius_m: float) -> Column:
    """Inclusive test that two points lie within ``radius_m`` geodesic metres."""
    limit = chord_for_arc(radius_m)
    return chord_squared(a, b) <= F.lit(limit * limit)


def _vincenty(lon1, lat1, lon2, lat2, tolerance: float = 1e-12, max_iter: int = 200):
    """Metres between points in NumPy arrays (NaN where an input is NaN), by
    Vincenty's inverse formula.  It doesn't converge for some pairs that lie
    almost opposite each other; these are measured in two legs."""
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    big_l = np.radians(np.mod(lon2 - lon1 + 540.0, 360.0) - 180.0)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / np.where(sin_s == 0, 1.0, sin_s))
            cos2_a = 1.0 - sin_a * sin_a
            cos_2sm = np.where(cos2_a == 0, 0.0, cos_s - 2.0 * su1 * su2 / np.where(cos2_a == 0, 1.0, cos2_a))
            c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
            prev = lam
            lam = big_l + (1 - c) * f * sin_a * (sigma + c * sin_s * (cos_2sm + c * cos_s * (-1 + 2 * cos_2sm ** 2)))
            if not np.any(np.abs(lam - prev) > tolerance):
                break
        u_sq = cos2_a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta = big_b * sin_s * (cos_2sm + big_b / 4 * (cos_s * (-1 + 2 * cos_2sm ** 2)
                                 - big_b / 6 * cos_2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos_2sm ** 2)))
        metres = np.where(sin_s == 0, 0.0, b * big_a * (sigma - delta))
        left = np.flatnonzero((np.abs(lam - prev) > tolerance) | (np.abs(lam) > np.pi))
    if len(left):
        metres[left] = _in_two_legs(*(np.asarray(v, float)[left] for v in (lon1, lat1, lon2, lat2)))
    return metres


def _in_two_legs(lon1, lat1, lon2, lat2):
    """Metres between nearly opposite points.  The shortest way crosses the
    circle of the two meridians halfway between the points, so it is the least
    sum of both legs over that circle: the best of 72 places, then narrowed
    down by golden sections."""
    halfway = lon1 + (np.mod(lon2 - lon1 + 540.0, 360.0) - 180.0) / 2

    def length(angle):  # from 0 at one pole, over the other at 180, and back
        lat, lon = 90.0 - np.where(angle > 180, 360 - angle, angle), halfway + np.where(angle > 180, 180.0, 0.0)
        return _vincenty(lon1, lat1, lon, lat) + _vincenty(lon, lat, lon2, lat2)

    places = np.arange(0.0, 360.0, 5.0)
    best = places[np.argmin([length(np.full_like(lon1, p)) for p in places], axis=0)]
    low, high, golden = best - 5.0, best + 5.0, (np.sqrt(5) - 1) / 2
    for _ in range(50):
        a, b = high - golden * (high - low), low + golden * (high - low)
        nearer = length(np.mod(a, 360)) < length(np.mod(b, 360))
        low, high = np.where(nearer, low, a), np.where(nearer, b, high)
    return length(np.mod((low + high) / 2, 360))


@F.pandas_udf(DoubleType())
def _geodesic_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    return pd.Series(_vincenty(lon1.to_numpy(float), lat1.to_numpy(float),
                               lon2.to_numpy(float), lat2.to_numpy(float)))


def geodesic_distance(lon1, lat1, lon2, lat2) -> Column:
    """Metres between two points along the WGS84 ellipsoid (Vincenty's
    inverse formula, iterated to convergence); null if a coordinate is null.

    The iteration runs in NumPy over Arrow batches: written as column
    expressions it needs one projection per term and iteration, and the
    plan analysis of that chain costs seconds per query.
    """
    cols = [_col(c) for c in (lon1, lat1, lon2, lat2)]
    complete = cols[0].isNotNull() & cols[1].isNotNull() & cols[2].isNotNull() & cols[3].isNotNull()
    return F.when(complete, _geodesic_udf(*cols))


def with_geodesic_distance(df: DataFrame, lon1, lat1, lon2, lat2, out: str) -> DataFrame:
    """``df`` plus column ``out``: the geodesic distance in metres."""
    return df.withColumn(out, geodesic_distance(lon1, lat1, lon2, lat2))


def in_geodesic_box(lon, lat, min_lon, min_lat, max_lon, max_lat) -> Column:
    """Point inside a box whose east-west edges are great-circle arcs.

    With m the middle longitude, h half the width and
    k = cos(lon - m) / cos(h), the point is inside when its longitude is in
    range and k*tan(min_lat) <= tan(lat) <= k*tan(max_lat).  The boundary
    counts as inside; a null coordinate is outside (the test is null).
    Bounds may be literals or columns.
    """
    lon, lat = _col(lon), _col(lat)
    lo_lon, lo_lat, hi_lon, hi_lat = (F.lit(v) if isinstance(v, (int, float)) else _col(v)
                                      for v in (min_lon, min_lat, max_lon, max_lat))
    mid = (lo_lon + hi_lon) / 2
    half = (hi_lon - lo_lon) / 2
    k = F.cos(F.radians(lon - mid)) / F.cos(F.radians(half))
    t = F.tan(F.radians(lat))
    return (lon.between(lo_lon, hi_lon)
            & (k * F.tan(F.radians(lo_lat)) <= t)
            & (t <= k * F.tan(F.radians(hi_lat))))


def geodesic_box_lat_range(min_lon: float, min_lat: float, max_lon: float,
                           max_lat: float) -> tuple[float, float]:
    """Plain latitude bounds enclosing a great-circle box.

    The edges bulge poleward between the corners; widening the bounds to the
    bulge gives a range filter Parquet can skip row groups with.
    """
    half = math.radians((max_lon - min_lon) / 2)
    lo = math.degrees(math.atan(math.tan(math.radians(min_lat)) / math.cos(half)))
    hi = math.degrees(math.atan(math.tan(math.radians(max_lat)) / math.cos(half)))
    return min(min_lat, lo), max(max_lat, hi)


def in_planar_box(lon, lat, min_lon, min_lat, max_lon, max_lat) -> Column:
    """Point inside a box with straight latitude edges, boundary inside."""
    return _col(lon).between(min_lon, max_lon) & _col(lat).between(min_lat, max_lat)

import datetime as dt

import pytest
from tripspark import schema
from tripspark.functions.geo import with_geodesic_distance


def test_geodesic_distances(spark):
    # Known WGS84 distances: along a meridian, along the equator, across the
    # antimeridian and across the pole.
    cases = [((0.0, 0.0), (0.0, 0.009), 995.168), ((0.0, 0.0), (0.00899, 0.0), 1000.762),
             ((179.998, 10.0), (-179.998, 10.0), 438.557), ((0.0, 89.997), (180.0, 89.997), 670.164),
             ((0.0, 0.0), (0.0, 1.0), 110574.389), ((0.0, 0.0), (1.0, 0.0), 111319.491)]
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b, _ in cases], "a double, b double, c double, d double")
    got = [r.m for r in with_geodesic_distance(df, "a", "b", "c", "d", "m").collect()]
    for value, (_, _, expected) in zip(got, cases):
        assert abs(value - expected) < 0.001

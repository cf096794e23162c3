"""Nearest labelled trips against measuring every pair."""

import numpy as np
import pytest

from tests.conftest import sf_dir
from tripspark import schema
from tripspark.functions.geo import _vincenty
from tripspark.plans.missing_regions import label_from_nearest
from tripspark.sources import read_trips


def check(trips, found):
    """Every unlabelled trip has the nearest labelled one, to a millimetre, and of those in one place the first."""
    started = [t for t in trips if t.origin_lon is not None and t.origin_lat is not None]
    labelled = [t for t in started if (t.region or "").strip()]
    lon, lat = (np.array([getattr(t, f"origin_{c}") for t in labelled], float) for c in ("lon", "lat"))
    ids = np.array([t.id for t in labelled])
    blank = {t.id: t for t in started if not (t.region or "").strip()}
    assert {r.id for r in found} == (blank.keys() if labelled else set()) and len(found) == len({r.id for r in found})
    for row in found:
        trip = blank[row.id]
        metres = _vincenty(np.full_like(lon, trip.origin_lon), np.full_like(lat, trip.origin_lat), lon, lat)
        place = int(np.flatnonzero(ids == row.neighbour_id)[0])
        assert row.region == labelled[place].region
        assert metres[place] <= metres.min() + 1e-3 and abs(row.distance_m - metres[place]) < 1e-3
        assert row.neighbour_id == ids[(lon == lon[place]) & (lat == lat[place])].min()


def test_given_trips(spark):
    trips = read_trips(spark, sf_dir("odd"))
    check(trips.collect(), label_from_nearest(trips).collect())


def made_up(spark, points):
    rows = [(i, region, lon, lat, None, None, None, None, None) for i, (region, lon, lat) in enumerate(points)]
    return spark.createDataFrame(rows, schema.TRIPS)


def test_across_the_antimeridian_the_poles_and_oceans(spark):
    rng = np.random.default_rng(3)
    points = [("Fiji", 179.99, -17.0), ("far", 170.0, -17.0), ("pole", 10.0, 89.99), ("ice", -170.0, 88.0), ("b", 180.0, 5.0),
              ("a", -180.0, 5.0), ("south", 77.0, -90.0), ("half", None, 3.0)]
    points += [(None, -179.99, -17.0), ("", -170.0, 89.99), ("  ", 0.0, -89.0), (None, 180.0, 5.0), (None, None, None), ("\t", -25.0, 10.0)]
    points += [(None, float(lon), float(lat)) for lon, lat in zip(rng.uniform(-180, 180, 60), rng.uniform(-90, 90, 60))]
    trips = made_up(spark, points)
    found = label_from_nearest(trips).collect()
    check(trips.collect(), found)
    assert next(r for r in found if r.id == 8).region == "Fiji"


def test_one_label_far_away_and_none(spark):
    one = made_up(spark, [("only", 0.0, 0.0), (None, 179.7, 0.5), (None, 180.0, 0.0)])
    found = {r.id: r.distance_m for r in label_from_nearest(one).collect()}
    assert found[1] == pytest.approx(19944127.421, abs=0.01)  # a published value for nearly opposite points
    assert found[2] == pytest.approx(20003931.459, abs=0.01)  # over a pole: half a meridian's ellipse
    assert label_from_nearest(made_up(spark, [(None, 1.0, 1.0), ("no origin", None, None)])).collect() == []

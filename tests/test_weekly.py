import json

import pytest

from tests.conftest import assert_matches_sql, duck_rows, sf_dir
from tripspark.operators.box import Box
from tripspark.plans import requests as Q
from tripspark.plans import weekly as W

CASES = [
    (W.trips_in_box, W.TRIPS_IN_BOX_SQL, False),
    (W.weekly_trips_in_box, W.WEEKLY_TRIPS_IN_BOX_SQL, True),
    (W.weekly_trips_in_box_planar, W.WEEKLY_TRIPS_IN_BOX_PLANAR_SQL, True),
    (W.weekly_average_in_box, W.WEEKLY_AVERAGE_IN_BOX_SQL, False),
    (W.weekly_trips_by_regions, W.WEEKLY_TRIPS_BY_REGIONS_SQL, True),
    (W.weekly_trips_all_regions, W.WEEKLY_TRIPS_ALL_REGIONS_SQL, True),
    (W.weekly_trips_by_regions_distinct, W.WEEKLY_TRIPS_BY_REGIONS_DISTINCT_SQL, True),
    (W.weekly_average_by_regions, W.WEEKLY_AVERAGE_BY_REGIONS_SQL, False),
    (Q.validate_box_requests, Q.VALIDATE_BOX_REQUESTS_SQL, False),
    (Q.answer_box_requests, Q.ANSWER_BOX_REQUESTS_SQL, False),
    (Q.answer_region_requests, Q.ANSWER_REGION_REQUESTS_SQL, False),
    (Q.unknown_requested_regions, Q.UNKNOWN_REQUESTED_REGIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_weekly_matches_sql(spark, folder, job, sql, ordered):
    data_dir = sf_dir(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_geodesic_box_edges(spark):
    # Box (0, 40, 40, 60): at longitude 20 the great-circle edges lie at
    # latitudes 41.763 and 61.519, so (20, 41) is outside and (20, 61) inside.
    box = Box.checked(0, 40, 40, 60)
    df = spark.createDataFrame([(20.0, 50.0), (20.0, 41.0), (20.0, 61.0), (41.0, 50.0), (None, 50.0)],
                               "lon double, lat double")
    got = [r[0] for r in df.select(box.contains("lon", "lat")).collect()]
    assert got == [True, False, True, False, None]
    planar = [r[0] for r in df.select(box.contains("lon", "lat", "planar")).collect()]
    assert planar == [True, True, False, False, None]


def test_box_checks():
    assert Box.checked(50, 70, -120, -30).min_lon == -120
    with pytest.raises(ValueError):
        Box.checked(-100, 0, 80, 10)
    with pytest.raises(ValueError):
        Box.checked(0, 0, 10, 90)
    assert Box.checked(-100, 0, 80, 90, edges="planar").max_lat == 90


def test_weekly_in_box_json(spark):
    data_dir = sf_dir("sf0.01")
    doc = W.weekly_trips_in_box_json(spark, data_dir).collect()
    assert len(doc) == 1
    data = json.loads(doc[0]["response"])["data"]
    rows = duck_rows(data_dir, W.WEEKLY_TRIPS_IN_BOX_SQL)
    assert len(data) == len(rows)
    for obj, row in zip(data, rows):
        assert obj["regions"] == row[0]
        assert obj["week_start"] == row[3].strftime("%Y-%m-%dT%H:%M:%S")
        assert isinstance(obj["weekly_avg_trips"], float) and obj["weekly_avg_trips"] == row[4]
        assert obj["bounding_box_longitude"] == -35.0 and obj["bounding_box_latitude"] == 20.0


def test_weekly_by_regions_json(spark):
    data_dir = sf_dir("odd")
    doc = W.weekly_trips_by_regions_json(spark, data_dir).collect()
    data = json.loads(doc[0]["response"])["data"]
    rows = duck_rows(data_dir, W.WEEKLY_TRIPS_BY_REGIONS_SQL)
    assert [(o["regions"], o["weekly_avg_trips"]) for o in data] == [(r[0], float(r[2])) for r in rows]


def test_box_request_cells(spark):
    data_dir = sf_dir("sf0.01")
    rows = Q.box_request_cells(spark, data_dir).collect()
    good = {r[0] for r in duck_rows(data_dir, Q.VALIDATE_BOX_REQUESTS_SQL) if r[1] in ("ok", "swapped")}
    assert {r.request_id for r in rows} == good
    for r in rows:
        assert 1 <= r.cells <= 16 and r.cell_deg == 0.125 * 4 ** r.level

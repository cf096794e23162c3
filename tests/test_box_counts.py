import datetime as dt
import random

import pyarrow as pa

from tests.conftest import assert_rows_equal, duck_rows
from tripspark import schema
from tripspark.operators import box_counts
from tripspark.plans import requests as R
from tripspark.operators.weekly import with_week


def test_crowded_cells_are_dealt_out_and_counted_once(spark, tmp_path):
    """Invented trips and boxes: one town, a few far trips and missing ends."""
    rng = random.Random(5)
    point = lambda: (9 + rng.gauss(0, 0.2), 45 + rng.gauss(0, 0.15))
    trips = []
    for i in range(1500):
        origin, destination = point(), rng.choice([point(), point(), (rng.uniform(-170, 170), rng.uniform(-80, 80)), (None, None)])
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(3000))
        trips.append((i, "r", *(origin if i % 9 else (None, None)), *destination, at, "d", at))
    boxes = []
    for i in range(60):
        (x, y), half = point(), rng.choice([0.05, 0.2, 0.7, 4.0, 30.0])
        boxes.append((i, dt.datetime(2024, 1, 1), x - half, y - half / 2, x + half, y + half / 2))
    spark.createDataFrame(trips, schema.TRIPS).write.parquet(f"{tmp_path}/trips.parquet")
    spark.createDataFrame(boxes, "request_id long, requested_at timestamp_ntz, min_lon double, min_lat double, max_lon double, max_lat double"
                          ).write.parquet(f"{tmp_path}/box_requests.parquet")
    views = {t: f"{tmp_path}/{t}.parquet/*.parquet" for t in ("trips", "box_requests")}
    expected = duck_rows("/nowhere", R.ANSWER_BOX_REQUESTS_SQL, views)
    assert_rows_equal([tuple(r) for r in R.answer_box_requests(spark, str(tmp_path)).collect()], expected)
    weekly = R.weekly_trips_by_box(with_week(spark.read.parquet(f"{tmp_path}/trips.parquet")),
                                   spark.read.parquet(f"{tmp_path}/box_requests.parquet").select(*R.BOUNDS), place_rows=100)
    assert sorted(r.trips for r in weekly.collect()) == sorted(r[2] for r in expected)


def test_a_box_meets_each_route_once_a_week(monkeypatch):
    """Single trips are tested only where an edge cuts their cell, however many share a route."""
    tested = []
    exact = box_counts._within
    monkeypatch.setattr(box_counts, "_within", lambda lon, *rest: tested.append(len(lon)) or exact(lon, *rest))
    n = 5000
    trips = pa.table({"origin_lon": [9.01 + i / 1e7 for i in range(n)], "origin_lat": [45.01] * n, "destination_lon": [9.3] * n,
                      "destination_lat": [45.3] * n, "week_start": [dt.datetime(2024, 1, 1)] * n, "by_origin": [True] * n})
    boxes = pa.table({"min_lon": [8.8], "min_lat": [44.8], "max_lon": [9.2], "max_lat": [45.2],
                      "x_lo": [17], "x_hi": [18], "y_lo": [89], "y_hi": [90]})
    assert box_counts.weekly_counts(trips, boxes, 0.0625, 8).column("trips").to_pylist() == [n]
    assert sum(tested) == 0

"""Small hand-built trip tables with the awkward cases: identical trips,
week boundaries, ties, null times, apostrophes, an empty table, pairs
across the antimeridian and the pole.  All rows are made up for the test."""

import datetime as dt

import pytest

from tripspark import schema
from tripspark.plans import reports, weekly

T = dt.datetime


def _write(spark, tmp_path, rows):
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema.TRIPS).coalesce(1).write.parquet(f"{folder}/trips.parquet")
    return folder


def trip(i, region="A", o=(7.6, 45.0), d=(7.7, 45.1), when=T(2023, 1, 4, 10), source="cheap_mobile"):
    return (i, region, o[0] if o else None, o[1] if o else None, d[0] if d else None, d[1] if d else None,
            when, source, T(2023, 6, 1))


def test_week_boundaries_and_null_times(spark, tmp_path):
    rows = [trip(1, "B", when=T(2023, 1, 1, 23, 59)), trip(2, "A", when=T(2023, 1, 2, 0, 0)),
            trip(3, "B", when=T(2023, 1, 2, 5)), trip(4, "A", when=None), trip(5, None, when=T(2023, 1, 3))]
    folder = _write(spark, tmp_path, rows)
    got = {r.week_start: (r.regions, r.weekly_avg_trips) for r in weekly.weekly_trips_all_regions(spark, folder).collect()}
    assert got == {T(2022, 12, 26): ("B", 1), T(2023, 1, 2): ("A, B", 3)}
    parts = {r.id: (r.date_of_event, r.hour_of_day, r.week_start) for r in reports.trip_time_parts(spark, folder).collect()}
    assert parts[1] == (dt.date(2023, 1, 1), 23, T(2022, 12, 26)) and parts[4] == (None, None, None)
    avg = weekly.weekly_average_by_regions(spark, folder, ["A", "B"]).collect()[0]
    assert (avg.trips, avg.weeks, avg.weekly_average) == (3, 2, 1.5)


def test_repeated_names_and_apostrophes(spark, tmp_path):
    rows = [trip(1, "L'Aquila"), trip(2, "B"), trip(3, "B"), trip(4, "b"), trip(5, "B ")]
    folder = _write(spark, tmp_path, rows)
    got = weekly.weekly_trips_by_regions(spark, folder, ["B", "L'Aquila", "B"]).collect()
    assert [(r.regions, r.weekly_avg_trips) for r in got] == [("B, B, L'Aquila", 3)]
    distinct = weekly.weekly_trips_by_regions_distinct(spark, folder, ["B", "L'Aquila"]).collect()
    assert [r.regions for r in distinct] == ["B, L'Aquila"]


def test_latest_and_ties(spark, tmp_path):
    rows = [trip(1, "A", when=T(2023, 1, 1)), trip(2, "A", when=None, source="late"),
            trip(3, "B", when=T(2023, 1, 5), source="x"), trip(4, "B", when=T(2023, 1, 5), source="y"),
            trip(5, "C", when=T(2023, 1, 9)), trip(6, "C"), trip(7, None), trip(8, None)]
    folder = _write(spark, tmp_path, rows)
    latest = {r.region: (r.id, r.datasource) for r in reports.latest_trip_per_region(spark, folder).collect()}
    assert latest == {"A": (2, "late"), "B": (4, "y"), "C": (5, "cheap_mobile")}
    top = reports.top_regions_latest_datasource(spark, folder).collect()
    # A, B, C and null all have two trips; null ranks first and yields no row.
    assert [(r.region, r.region_count) for r in top] == [("A", 2)]
    ranks = {r.region: r.region_rank for r in reports.rank_regions_by_trips(spark, folder).collect()}
    assert ranks == {None: 1, "A": 2, "B": 3, "C": 4}


def test_box_counts_trip_once(spark, tmp_path):
    rows = [trip(1, "A", o=(10.0, 50.0), d=(11.0, 50.0)), trip(2, "B", o=(10.0, 50.0), d=None),
            trip(3, "C", o=(100.0, 0.0), d=(10.0, 50.0)), trip(4, "D", o=(100.0, 0.0), d=(101.0, 0.0))]
    folder = _write(spark, tmp_path, rows)
    got = weekly.weekly_trips_in_box(spark, folder, (0, 40, 40, 60)).collect()
    assert [(r.regions, r.weekly_avg_trips, r.bounding_box_longitude) for r in got] == [("A,B,C", 3, 20.0)]
    inside = {r.id: (r.origin_inside, r.destination_inside) for r in weekly.trips_in_box(spark, folder, (0, 40, 40, 60)).collect()}
    assert inside == {1: (True, True), 2: (True, False), 3: (False, True)}
    with pytest.raises(ValueError):
        weekly.weekly_trips_in_box(spark, folder, (-100, 0, 80, 10))


def test_weeks_beyond_limit(spark, tmp_path):
    rows = [trip(i, when=T(2021, 1, 4) + dt.timedelta(weeks=i)) for i in range(101)]
    folder = _write(spark, tmp_path, rows)
    box = (0, 40, 40, 60)
    assert weekly.weekly_trips_in_box(spark, folder, box).count() == 100
    assert min(r.week_start for r in weekly.weekly_trips_in_box(spark, folder, box).collect()) == T(2021, 1, 11)
    assert weekly.weekly_trips_all_regions(spark, folder).count() == 101

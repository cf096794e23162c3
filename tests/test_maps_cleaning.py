import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, sf_dir
from tripspark import schema
from tripspark.plans import cleaning, maps, silences


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (silences.datasource_silences, silences.DATASOURCE_SILENCES_SQL),
    (cleaning.clean_trips_table, cleaning.CLEAN_TRIPS_TABLE_SQL),
    (maps.trips_between_regions, maps.TRIPS_BETWEEN_REGIONS_SQL),
    (maps.trip_map_tiles, maps.TRIP_MAP_TILES_SQL),
])
def test_job_equals_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, sf_dir(folder)), sf_dir(folder), sql)


def test_silences_within_and_across_hours(spark):
    at = lambda *clock: dt.datetime(2024, 3, 10, *clock)
    rows = [("a", at(1, 0)), ("a", at(1, 50)), ("a", at(2, 40)), ("a", at(2, 40)), ("b", at(3, 0)), (None, at(2, 59, 59, 1)), ("c", None)]
    found = silences.longest_silences(spark.createDataFrame(rows, "datasource string, datetime timestamp_ntz")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        "a": (at(1, 0), at(1, 50), 3000), "b": (at(3, 0), at(3, 0), 0), None: (at(2, 59, 59, 1), at(3, 0), 0)}


def test_cleaning_twice_changes_nothing(spark, tmp_path):
    once = cleaning.clean_trips_table(spark, sf_dir("odd"))
    again = cleaning.clean_trips(once.drop("copies"), str(tmp_path))
    assert again.agg(F.max("copies")).first()[0] == 1
    assert again.drop("copies").exceptAll(once.drop("copies")).isEmpty() and again.count() == once.count()


def test_tiles_at_the_edges_of_the_map(spark):
    rows = [(1, "r", 180.0, 0.0, -180.0, 85.06, None, None, None), (2, "r", 0.0, -90.0, None, 1.0, None, None, None)]
    tiles = maps.map_tiles(spark.createDataFrame(rows, schema.TRIPS), 1).collect()
    assert sorted(map(tuple, tiles)) == [(0, 0, 0, 1, 0), (1, 0, 1, 1, 0)]


def test_no_trips_give_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], schema.TRIPS)
    for found in (silences.longest_silences(none), cleaning.clean_trips(none, str(tmp_path)), maps.flows_between_regions(none),
                  maps.map_tiles(none)):
        assert found.isEmpty()

import datetime as dt

import pytest

from tests.conftest import assert_matches_sql, sf_dir
from tripspark.plans import changed_answers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_sql(spark, folder):
    assert_matches_sql(changed_answers.changed_region_answers(spark, sf_dir(folder)), sf_dir(folder),
                       changed_answers.CHANGED_REGION_ANSWERS_SQL)


def test_only_trips_after_the_request_count_as_missed(spark):
    monday, day = dt.datetime(2024, 3, 4), dt.timedelta(days=1)
    trips = [(region, monday + day, monday + arrived * day) for region, arrived in
             [("a", 2), ("a", 8), ("a", 9), ("a", 12), ("b", 10), ("b", 3), (None, 20)]]
    # Request 1 came before the week was over, 2 as it ended, 3 as a trip arrived, 5 after all trips.
    requests = [(1, monday + 6 * day, ["a"]), (2, monday + 7 * day, ["a", "a", None]), (3, monday + 9 * day, ["b", "a"]),
                (4, monday + 9 * day, ["b", "a"]), (5, monday + 12 * day, ["a", "b"]), (6, monday + 9 * day, None)]
    found = changed_answers.changed_answers(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp_ntz, regions array<string>"),
        spark.createDataFrame(trips, "region string, datetime timestamp_ntz, ingested_at timestamp_ntz")).collect()
    assert sorted(map(tuple, found)) == [(2, monday, 1, 4), (3, monday, 4, 6), (4, monday, 4, 6)]

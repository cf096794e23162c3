import datetime as dt

import pytest

from tests.conftest import duck_rows, sf_dir
from tripspark import schema
from tripspark.plans import forecast

WEEK = dt.timedelta(days=7)
WEEKLY = """SELECT region, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week, count(*) FROM trips
WHERE datetime IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_is_no_worse_than_repeating_the_last_week(spark, folder):
    counts = {(r, w): n for r, w, n in duck_rows(sf_dir(folder), WEEKLY)}
    newest = max(w for _, w in counts)
    tested, rows = newest - 4 * WEEK, forecast.forecast_weekly_trips(spark, sf_dir(folder)).collect()
    assert {(r.region, r.week_start) for r in rows} == {
        (region, tested + k * WEEK) for region, week in counts if week < tested for k in range(8)}
    assert len(rows) == len({(r.region, r.week_start) for r in rows})
    own = repeated = 0
    for r in rows:
        assert r.expected_trips >= 0
        assert r.actual_trips == (counts.get((r.region, r.week_start), 0) if r.week_start < newest else None)
        if r.week_start < newest:
            own += (r.expected_trips - r.actual_trips) ** 2
            repeated += (counts.get((r.region, tested - WEEK), 0) - r.actual_trips) ** 2
    assert own <= repeated


def test_steady_and_young_regions(spark):
    """Invented trips: one region with 3 trips a week, one that begins a week before the test, one too late for it."""
    monday = dt.datetime(2024, 9, 30)
    weeks = [("steady", k, 3) for k in range(30)] + [("young", 5, 6), ("late", 2, 9), (None, 20, 1)]
    rows = [(i, region, 1.0, 1.0, 1.0, 1.0, monday - k * WEEK, "d", monday)
            for i, (region, k) in enumerate((region, k) for region, k, n in weeks for _ in range(n))]
    found = forecast.forecast_weeks(spark.createDataFrame(rows, schema.TRIPS)).collect()
    assert {r.region for r in found} == {"steady", "young", None}
    assert all(r.expected_trips == pytest.approx(3) for r in found if r.region == "steady")
    assert all(r.expected_trips == pytest.approx(6) for r in found if r.region == "young" and r.week_start < monday)
    assert forecast.forecast_weeks(spark.createDataFrame([], schema.TRIPS)).isEmpty()

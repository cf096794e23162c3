import pytest

from tests.conftest import assert_matches_sql, sf_dir
from tripspark.plans import reports as P

CASES = [
    (P.count_trips, P.COUNT_TRIPS_SQL, False),
    (P.count_trips_by_region, P.COUNT_TRIPS_BY_REGION_SQL, False),
    (P.rank_regions_by_trips, P.RANK_REGIONS_BY_TRIPS_SQL, False),
    (P.latest_trip_per_region, P.LATEST_TRIP_PER_REGION_SQL, False),
    (P.top_regions_latest_datasource, P.TOP_REGIONS_LATEST_DATASOURCE_SQL, False),
    (P.latest_datasource_all_regions, P.LATEST_DATASOURCE_ALL_REGIONS_SQL, False),
    (P.regions_for_datasource, P.REGIONS_FOR_DATASOURCE_SQL, True),
    (P.region_datasource_counts, P.REGION_DATASOURCE_COUNTS_SQL, False),
    (P.datasource_activity, P.DATASOURCE_ACTIVITY_SQL, False),
    (P.weekly_trips_per_region, P.WEEKLY_TRIPS_PER_REGION_SQL, False),
    (P.hourly_trip_profile, P.HOURLY_TRIP_PROFILE_SQL, False),
    (P.daily_trips_by_region, P.DAILY_TRIPS_BY_REGION_SQL, False),
    (P.trip_time_parts, P.TRIP_TIME_PARTS_SQL, False),
    (P.duplicate_trip_contents, P.DUPLICATE_TRIP_CONTENTS_SQL, False),
    (P.late_trips_by_week, P.LATE_TRIPS_BY_WEEK_SQL, False),
    (P.top_routes, P.TOP_ROUTES_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql, ordered):
    data_dir = sf_dir(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_reconciled_region_counts(spark):
    import unicodedata

    import pyarrow.parquet as pq
    data_dir = sf_dir("odd")
    labels = pq.read_table(f"{data_dir}/trips.parquet", columns=["region"]).column(0).to_pylist()
    trips, variants = {}, {}
    for label in labels:
        if label is None:
            continue
        norm = unicodedata.normalize("NFC", label).strip().lower()
        trips[norm] = trips.get(norm, 0) + 1
        variants.setdefault(norm, set()).add(label)
    got = {r.normalized: (r.trips, r.variants) for r in P.reconciled_region_counts(spark, data_dir).collect()}
    assert got == {k: (trips[k], len(variants[k])) for k in trips}

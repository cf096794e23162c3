import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_matches_sql, assert_rows_equal, duck_rows, sf_dir
from tripspark import schema
from tripspark.plans import ingest as I
from tripspark.plans import reports as P
from tripspark.plans import storage as S
from tripspark.sources import read_saved_envelopes


def test_truncate_leaves_empty_table(spark):
    df = S.truncate_trips_table(spark, sf_dir("sf0.001"))
    assert df.count() == 0
    assert df.schema.simpleString() == schema.TRIPS.simpleString()


def test_reset_modes(spark, tmp_path):
    store = str(tmp_path)
    S.register_trips_copy(spark, sf_dir("sf0.001"), "trips_modes", store)
    assert S.reset_trips_table(spark, "trips_modes", store, "create_if_absent").count() == 1000
    assert S.reset_trips_table(spark, "trips_modes", store, "recreate").count() == 0
    with pytest.raises(ValueError):
        S.reset_trips_table(spark, "trips_modes", store, "wipe")


def test_cluster_keeps_every_row(spark):
    data_dir = sf_dir("odd")
    got = [tuple(r) for r in S.cluster_trips_by_location(spark, data_dir).collect()]
    expected = [tuple(r.values()) for r in pq.read_table(f"{data_dir}/trips.parquet").to_pylist()]
    assert_rows_equal(got, expected)


def test_merge_equals_counting_at_once(spark, tmp_path):
    data_dir = sf_dir("odd")
    table = str(tmp_path / "counts")
    first = sorted((tuple(r) for r in S.merge_weekly_counts(spark, P.read_trips(spark, data_dir), table).collect()),
                   key=repr)
    again = sorted((tuple(r) for r in S.merge_weekly_counts(spark, P.read_trips(spark, data_dir), table).collect()),
                   key=repr)
    assert first == again
    assert_rows_equal(first, duck_rows(data_dir, P.WEEKLY_TRIPS_PER_REGION_SQL))


def test_merge_in_two_loads(spark, tmp_path):
    data_dir = sf_dir("sf0.01")
    table = str(tmp_path / "counts")
    trips = P.read_trips(spark, data_dir)
    S.merge_weekly_counts(spark, trips.where("ingested_at < '2024-01-01'"), table)
    merged = S.merge_weekly_counts(spark, trips, table).collect()
    assert_rows_equal([tuple(r) for r in merged], duck_rows(data_dir, P.WEEKLY_TRIPS_PER_REGION_SQL))


def test_merge_of_half_a_day_and_then_the_whole(spark, tmp_path):
    data_dir = sf_dir("sf0.01")
    table = str(tmp_path / "counts")
    trips = P.read_trips(spark, data_dir)
    S.merge_weekly_counts(spark, trips.where("hour(ingested_at) < 12"), table)
    S.merge_weekly_counts(spark, trips, table)
    merged = S.merge_weekly_counts(spark, trips.where("hour(ingested_at) >= 12"), table).collect()
    assert_rows_equal([tuple(r) for r in merged], duck_rows(data_dir, P.WEEKLY_TRIPS_PER_REGION_SQL))


def test_unreadable_delivery_is_named(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"Records": [{"messageId": "made up for this test"')
    with pytest.raises(Exception, match="not a saved delivery: cut.json"):
        read_saved_envelopes(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_checks(spark, folder):
    data_dir = sf_dir(folder)
    assert_matches_sql(I.redelivered_messages(spark, data_dir), data_dir, I.REDELIVERED_MESSAGES_SQL)
    assert_matches_sql(I.envelope_checksum_mismatches(spark, data_dir), data_dir,
                       I.ENVELOPE_CHECKSUM_MISMATCHES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_load(spark, folder):
    data_dir = sf_dir(folder)
    got = [tuple(r) for r in I.load_trips_csv(spark, data_dir).collect()]
    rows = pq.read_table(f"{data_dir}/sample_trips.parquet").to_pylist()
    from tests.message_rules import parse_point, parse_time
    import re
    expected = {}
    for r in rows:
        if all(r[c] == c for c in schema.CSV_FIELDS):
            continue
        strip = lambda v: None if v is None else v.strip()
        pts = []
        ok = True
        for c in ("origin_coord", "destination_coord"):
            v = strip(r[c])
            p = (None, None) if v is None else parse_point(v)
            ok = ok and p is not None
            pts.append(p)
        t = strip(r["datetime"])
        ts = None if t is None else (parse_time(t) if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t) else None)
        ok = ok and (t is None or ts is not None)
        ok = ok and all(r[c] is None or len(r[c]) <= 255 for c in ("region", "datasource"))
        if ok:
            expected[(r["file_name"], r["line_no"])] = (r["region"], *pts[0], *pts[1], ts, r["datasource"])
    assert {(g[0], g[1]): g[3:] for g in got} == expected
    assert len({g[2] for g in got}) == len(got)
    counts = I.regions_for_datasource_csv(spark, data_dir).collect()
    want = {}
    for v in expected.values():
        if v[-1] == "cheap_mobile":
            want[v[0]] = want.get(v[0], 0) + 1
    assert {r.region: r.region_count for r in counts} == want


def test_csv_files_load(spark, tmp_path):
    # Made-up CSV lines: a header, a header repeated inside the file, a good
    # line, a line with an impossible date and one with a malformed point.
    src = tmp_path / "in"
    src.mkdir()
    (src / "trips_a.csv").write_text(
        "region,origin_coord,destination_coord,datetime,datasource\n"
        "Turin,POINT (7.6 45.0),POINT (7.7 45.1),2018-05-01 05:24:37,cheap_mobile\n"
        "region,origin_coord,destination_coord,datetime,datasource\n"
        "Prague,POINT (14.4 50.0),POINT (14.5 50.1),2018-02-30 10:00:00,funny_car\n"
        "Hamburg,POINT (x y),POINT (10.0 53.5),2018-05-02 06:00:00,baba_car\n")
    from tripspark.sources import read_trip_csv_files
    rows = read_trip_csv_files(spark, str(src))
    loaded = I.load_csv_rows(spark, rows, str(tmp_path / "store"), "files").collect()
    assert [(r.file_name, r.region, r.datasource) for r in loaded] == [("trips_a.csv", "Turin", "cheap_mobile")]
    rejects = spark.read.parquet(str(tmp_path / "store" / "rejects")).collect()
    assert sorted(r.reason for r in rejects) == ["bad_point", "bad_time"]


def test_table_jobs_match_sql(spark):
    data_dir = sf_dir("odd")
    assert_matches_sql(S.cluster_trips_by_location(spark, data_dir), data_dir, S.CLUSTER_TRIPS_BY_LOCATION_SQL)
    assert_matches_sql(S.truncate_trips_table(spark, data_dir), data_dir, S.RESET_TRIPS_TABLE_SQL)
    assert_matches_sql(S.merge_weekly_region_counts(spark, data_dir), data_dir, S.MERGE_WEEKLY_REGION_COUNTS_SQL)

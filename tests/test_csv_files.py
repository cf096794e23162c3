"""Raw CSV files, read in many splits, with every line accounted for; and ids without gaps.
All lines are made up for the test."""

import csv
import random

import pytest

from tests.test_ingest_cases import body, envelope
from tripspark import schema
from tripspark.operators.store import id_high_water, read_stored_trips
from tripspark.plans.ingest import ingest_envelopes, load_raw_csv_files

HEADER = ",".join(schema.CSV_FIELDS)
GOOD = "Turin,POINT (7.6 45.0),POINT (7.7 45.1),2018-05-01 05:24:37,cheap_mobile"
LINES = {
    GOOD: "loaded", HEADER: "header", "": "bad_line", "a,b,c": "bad_line", GOOD + ",more": "bad_line", ",,,,": "loaded",
    '"Say ""hi"", Älv", POINT (7.6 45.0) ,,, padded ': "loaded", '"",POINT (7.6 45.0),,,': "loaded",
    "r" * 256 + ",POINT (x y),,never,a": "bad_label", "a,POINT (7.6 91),,never,a": "bad_point", "a,,,2018-02-30 10:00:00,b": "bad_time",
}


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_every_line_is_found_by_file_and_number(spark, tmp_path, small_splits):
    rng, folder, expected = random.Random(1), tmp_path / "in", {}
    folder.mkdir()
    for name, count, end in (("a.csv", 700, "\n"), ("b.csv", 40, "\r\n"), ("only_a_header.csv", 0, "")):
        lines = [HEADER, *rng.choices(list(LINES), k=count)]
        (folder / name).write_bytes((end or "\n").join(lines).encode() + end.encode())
        expected |= {(name, n): line for n, line in enumerate(lines[1:], 2)}
    store = str(tmp_path / "store")
    found = load_raw_csv_files(spark, str(folder), store).collect()
    assert len(found) == len(expected)
    for row in found:
        line = expected[row.file_name, row.line_no]
        assert row.status == LINES[line]
        fields = next(csv.reader([line]), []) if row.status != "bad_line" else [None] * 5
        assert ((row.region or ""), (row.datasource or "")) == ((fields[0] or ""), (fields[4] or ""))
        assert (row.region is None) == (row.status == "bad_line" or line.startswith(","))
        assert (row.origin_lon == 7.6) == (row.status == "loaded" and "POINT (7.6" in line)
    rejects = {(r.file_name, r.line_no): (r.reason, r.line) for r in spark.read.parquet(f"{store}/rejects").collect()}
    assert rejects == {k: (LINES[v], v) for k, v in expected.items() if LINES[v].startswith("bad")}
    loaded = read_stored_trips(spark, f"{store}/trips").collect()
    assert sorted(r.id for r in loaded) == list(range(1, len(found) - len(rejects) - sum(r.status == "header" for r in found) + 1))
    assert len(load_raw_csv_files(spark, str(folder), store).collect()) == len(found)  # a rerun loads nothing again
    assert read_stored_trips(spark, f"{store}/trips").count() == len(loaded)


def test_ids_have_no_gaps_over_several_loads(spark, tmp_path):
    store, total = str(tmp_path / "store"), 0
    for load in range(3):
        batch = [envelope(f"e{load}-{i}", [body()] * (i % 4) + ["{"] * (i % 5 == 0) + [body()]) for i in range(30)]
        total += ingest_envelopes(spark, spark.createDataFrame(batch, schema.ENVELOPES).repartition(7), store, f"load{load}").count()
    ids = sorted(r.id for r in read_stored_trips(spark, f"{store}/trips").select("id").collect())
    assert ids == list(range(1, total + 1)) and id_high_water(spark, f"{store}/trips") == total

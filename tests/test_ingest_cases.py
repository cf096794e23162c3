"""Hand-built deliveries for each ingestion rule.  Every message here is
made up for the test."""

import datetime as dt
import json

import pytest

from tripspark import schema
from tripspark.operators.ingest import checked_records

GOOD = {"region": "Turin", "origin_coord": "POINT (7.6 45.0)", "destination_coord": "POINT (7.7 45.1)",
        "datetime": "2023-01-04T10:00:00", "datasource": "cheap_mobile"}


def body(**changes):
    msg = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg)


def envelope(env_id, bodies):
    recs = [{"message_id": f"{env_id}-{i}", "receipt_handle": None, "body": b, "attributes": None,
             "md5_of_body": None, "event_source": None, "event_source_arn": None, "aws_region": None}
            for i, b in enumerate(bodies)]
    return (env_id, dt.datetime(2023, 1, 5), recs)


THIRD = {
    "extra_keys": (body(messageId="x", timestamp="2023-01-04T10:00:00.5"), 3, 3, None),
    "empty_label": (body(region=""), 3, 3, None),
    "label_255": (body(datasource="d" * 255), 3, 3, None),
    "null_point": (body(origin_coord=None), 3, 3, None),
    "null_time": (body(datetime=None), 3, 3, None),
    "copy": (body(), 3, 3, None),
    "fraction_time": (body(datetime="2023-01-04 10:00:00.123456"), 3, 3, None),
    "escaped_label": ('{"region":"S\\u00e3o","origin_coord":null,"destination_coord":null,'
                      '"datetime":null,"datasource":"x"}', 3, 3, None),
    "not_json": ("{not json", 0, 2, "not_json"),
    "array": ("[1, 2]", 0, 2, "not_json"),
    "repeated_key": ('{"region":"a","region":"b","origin_coord":null,"destination_coord":null,'
                     '"datetime":null,"datasource":"x"}', 0, 2, "not_json"),
    "text_after": (body() + " garbage", 0, 2, "not_json"),
    "second_object": (body() + body(), 0, 2, "not_json"),
    "marker_after": (body() + ',"end of message"', 0, 2, "not_json"),
    "comma_after": (body() + ",", 0, 2, "not_json"),
    "brace_after": (body() + "}", 0, 2, "not_json"),
    "missing_key": (body(datasource=KeyError), 0, 2, "missing_key"),
    "null_label": (body(region=None), 0, 2, "bad_label"),
    "number_label": (body(region=5), 0, 2, "bad_label"),
    "label_256": (body(region="r" * 256), 0, 2, "bad_label"),
    "bad_point": (body(origin_coord="POINT (x y)"), 0, 2, "bad_point"),
    "ewkt_point": (body(origin_coord="SRID=4326;POINT (7.6 45.0)"), 0, 2, "bad_point"),
    "exponent_point": (body(origin_coord="POINT (1e-05 45.0)"), 0, 2, "bad_point"),
    "latitude_91": (body(destination_coord="POINT (7.6 91.0)"), 0, 2, "bad_point"),
    "bad_time": (body(datetime="2023-02-30T10:00:00"), 0, 2, "bad_time"),
    "zoned_time": (body(datetime="2023-01-04T10:00:00Z"), 0, 2, "bad_time"),
    "numeric_time": (body(datetime=1672826400), 0, 2, "bad_time"),
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = [envelope(name, [body(), body(region="Prague"), b]) for name, (b, _, _, _) in THIRD.items()]
    df = spark.createDataFrame(rows, schema.ENVELOPES)
    return {mode: checked_records(df, mode).collect() for mode in ("reject_batch", "reject_row")}


@pytest.mark.parametrize("name", sorted(THIRD))
def test_third_message(cases, name):
    _, batch_kept, row_kept, reason = THIRD[name]
    batch = [r for r in cases["reject_batch"] if r.envelope_id == name]
    row = [r for r in cases["reject_row"] if r.envelope_id == name]
    assert sum(r.stored for r in batch) == batch_kept
    assert sum(r.stored for r in row) == row_kept
    assert [r.reason for r in batch if r.position == 2] == [reason]


def test_long_replays(spark):
    bad_point = [body() for _ in range(1200)]
    bad_point[699] = body(origin_coord="POINT (x y)")
    missing = [body() for _ in range(1200)]
    missing[699] = body(region=KeyError)
    df = spark.createDataFrame([envelope("point", bad_point), envelope("key", missing)], schema.ENVELOPES)
    batch = checked_records(df).collect()
    row = checked_records(df, "reject_row").collect()
    stored = lambda rows, env: sum(r.stored for r in rows if r.envelope_id == env)
    assert stored(batch, "point") == 500 and stored(row, "point") == 1199
    assert stored(batch, "key") == 0 and stored(row, "key") == 1199
    lost = {r.lost_reason for r in batch if r.envelope_id == "point" and not r.stored}
    assert lost == {"bad_point", "chunk_lost"}
    assert {r.lost_reason for r in batch if r.envelope_id == "key" and r.position != 699} == {"batch_rejected"}


def test_parsed_values(spark):
    df = spark.createDataFrame([envelope("v", [body(datetime="2023-01-04 10:00:00.5"), body(origin_coord=None)])],
                               schema.ENVELOPES)
    rows = sorted(checked_records(df).collect(), key=lambda r: r.position)
    assert (rows[0].origin_lon, rows[0].origin_lat, rows[0].destination_lat) == (7.6, 45.0, 45.1)
    assert rows[0].datetime == dt.datetime(2023, 1, 4, 10, 0, 0, 500000)
    assert rows[1].origin_lon is None and rows[1].stored


def test_replay_saved_files(spark, tmp_path):
    # Made-up saved deliveries in the queue's camel-case layout, one per file.
    folder = tmp_path / "saved"
    folder.mkdir()

    def saved(env_id, bodies):
        recs = [{"messageId": f"{env_id}-{i}", "receiptHandle": "h", "body": b,
                 "attributes": {"ApproximateReceiveCount": "1", "SentTimestamp": "1672826400000",
                                "SenderId": "s", "ApproximateFirstReceiveTimestamp": "1672826400001"},
                 "messageAttributes": {}, "md5OfBody": "x", "eventSource": "queue", "eventSourceARN": "arn",
                 "awsRegion": "r"} for i, b in enumerate(bodies)]
        (folder / f"{env_id}.json").write_text(json.dumps({"Records": recs}, indent=2))

    saved("good", [body(), body(region="Prague")])
    saved("bad", [body(), body(region=KeyError)])
    from tripspark.plans.ingest import replay_envelope_files
    rows = replay_envelope_files(spark, str(folder), store=str(tmp_path / "store")).collect()
    assert sorted((r.envelope_id, r.position, r.region) for r in rows) == [("good", 0, "Turin"), ("good", 1, "Prague")]

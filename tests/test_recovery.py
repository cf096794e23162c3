"""Messages lost with a bad delivery come back once each.  All deliveries are made up for the test."""

import datetime as dt

from tests.conftest import sf_dir
from tests.test_ingest_cases import body
from tripspark import schema
from tripspark.operators.ingest import checked_records
from tripspark.operators.store import read_stored_trips
from tripspark.plans import recovery as R
from tripspark.sources import read_envelopes


def delivery(name, day, messages):
    return name, dt.datetime(2023, 1, day), [(m, None, text, None, None, None, None, None) for m, text in messages]


def plain_lost(records):
    """``(envelope_id, position)`` of the record to bring back for each lost message."""
    messages = {}
    for r in records:
        messages.setdefault(r.message_id or (r.envelope_id, r.position), []).append(r)
    best = [min((r.received_at, r.envelope_id.encode(), r.position) for r in rows if r.reason is None)
            for rows in messages.values() if not any(r.stored for r in rows) and any(r.reason is None for r in rows)]
    return sorted((name.decode(), position) for _, name, position in best)


def test_each_lost_message_comes_back_once(spark, tmp_path):
    good, bad = body(), "{cut off"
    rows = [delivery("a", 3, [("m1", good), ("m2", good), (None, good), (None, good), ("m9", bad)]),
            delivery("b", 2, [("m1", good), ("m3", bad), ("m4", good), ("m4", good)]),
            delivery("c", 4, [("m2", body(region="stored")), ("m5", good)]),  # a good delivery
            delivery("d", 2, [("m1", good), ("m3", good), ("m6", bad)])]
    envelopes, store = spark.createDataFrame(rows, schema.ENVELOPES), str(tmp_path / "store")
    found = R.recover_messages(spark, envelopes, store, "one").collect()
    expected = [("a", 2), ("a", 3), ("b", 0), ("b", 2), ("d", 1)]
    assert sorted((r.envelope_id, r.position) for r in found) == expected == plain_lost(checked_records(envelopes).collect())
    # The same load again, and another one over the same deliveries and a new one, store nothing twice.
    R.recover_messages(spark, envelopes, store, "one")
    more = envelopes.union(spark.createDataFrame([delivery("e", 5, [("m1", good), ("m7", good), ("m8", bad)])], schema.ENVELOPES))
    assert [r.message_id for r in R.recover_messages(spark, more, store, "two").collect()] == ["m7"]
    stored = read_stored_trips(spark, f"{store}/trips").collect()
    assert sorted(r.id for r in stored) == [1, 2, 3, 4, 5, 6]
    assert sorted((r.source_id, r.source_pos) for r in stored) == sorted([*expected, ("e", 1)])


def test_a_stop_before_the_trips_are_stored(spark, tmp_path, monkeypatch):
    rows = [delivery("a", 3, [("m1", body()), ("m2", "{")])]
    envelopes, store = spark.createDataFrame(rows, schema.ENVELOPES), str(tmp_path / "store")
    with monkeypatch.context() as stop:
        stop.setattr(R, "append_trip_load", lambda *a, **k: None)
        R.recover_messages(spark, envelopes, store, "one")
    assert R.recover_messages(spark, envelopes, store, "one").count() == 1
    assert read_stored_trips(spark, f"{store}/trips").count() == 1


def test_given_deliveries(spark):
    data_dir = sf_dir("odd")
    found = [(r.envelope_id, r.position) for r in R.recover_lost_trips(spark, data_dir).collect()]
    assert sorted(found) == plain_lost(checked_records(read_envelopes(spark, data_dir)).collect())

import datetime as dt
import json
from collections import defaultdict

import pytest

from tests.conftest import assert_matches_sql, sf_dir
from tests.message_rules import KEYS, check
from tripspark import schema
from tripspark.plans import message_fields, open_data
from tripspark.sources import read_envelopes

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def fields_of(body):
    if check(body)[0] == "not_json":
        return []
    values = json.loads(body)
    return [(k, TYPES[type(v)]) for k, v in values.items()] + [(k, "missing") for k in KEYS if k not in values]


def plain_message_fields(envelopes):
    times = defaultdict(list)
    for e in envelopes:
        for r in e.records or []:
            for field in fields_of(r.body):
                times[r.attributes.sender_id if r.attributes else None, *field].append(e.received_at)
    return {(*key, len(at), min(at), max(at)) for key, at in times.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_fields_equal_plain_count(spark, folder):
    found = message_fields.track_message_fields(spark, sf_dir(folder)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_message_fields(read_envelopes(spark, sf_dir(folder)).collect())


def test_message_fields_of_unusual_bodies(spark):
    """Invented bodies: nested values, escaped and empty names, and texts that aren't one object."""
    bodies = ['{"region": {"a": 1}, "\\u0061": 1e3, "": [], "x.y": true, "datetime": null}', '{}', '[]', 'null', '{"a": 1} {"b": 2}',
              '{"a": 12345678901234567890123}', None, '{"a": "1", "a": 2}']
    at = dt.datetime(2024, 1, 1)
    rows = [("e", at, [(b, (None,)) for b in bodies])]
    kind = "envelope_id string, received_at timestamp_ntz, records array<struct<body: string, attributes: struct<sender_id: string>>>"
    found = {(r.field, r.type): r.records for r in message_fields.message_fields(spark.createDataFrame(rows, kind)).collect()}
    assert found == {("region", "object"): 1, ("a", "number"): 2, ("", "array"): 1, ("x.y", "boolean"): 1, ("datetime", "null"): 1,
                     ("region", "missing"): 2, ("datetime", "missing"): 2, **{(k, "missing"): 3 for k in KEYS if k not in ("region", "datetime")}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flows_equal_sql(spark, folder):
    assert_matches_sql(open_data.publish_anonymous_flows(spark, sf_dir(folder)), sf_dir(folder), open_data.PUBLISH_ANONYMOUS_FLOWS_SQL)


def test_small_flows_join_on_coarser_grids_or_stay_out(spark, tmp_path):
    """Invented trips: 10 in one fine cell, 6 and 5 in two neighbours, 9 alone, and 20 copies of one message."""
    spots = [(0.005, 10), (0.015, 6), (0.025, 5), (50.5, 9)]
    at = dt.datetime(2024, 2, 29, 12)
    trips = [(x, at + dt.timedelta(seconds=k)) for x, copies in spots for k in range(copies)] + [(-70.5, at)] * 20
    rows = [(i, "r", x, x, x, x, when, "d", at) for i, (x, when) in enumerate(trips)] + [(99, "r", 0.005, None, 1.0, 1.0, at, "d", at)]
    found = open_data.publish_flows(spark.createDataFrame(rows, schema.TRIPS), str(tmp_path)).collect()
    month = dt.date(2024, 2, 1)
    assert sorted(map(tuple, found)) == [(month, 10, 0, 0, 0, 0, 11), (month, 100, 0, 0, 0, 0, 10)]

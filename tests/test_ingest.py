import pyarrow.parquet as pq
import pytest

from tests.conftest import sf_dir
from tests.message_rules import envelope_outcome
from tripspark.plans import ingest as I


def _envelopes(folder):
    return pq.read_table(f"{sf_dir(folder)}/trip_envelopes.parquet").to_pylist()


def _expected(folder, by_record=False):
    rows = {}
    for env in _envelopes(folder):
        for pos, reason, stored, lost, parsed in envelope_outcome(env["records"], by_record):
            rows[(env["envelope_id"], pos)] = (reason, stored, lost, parsed, env)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_rules(spark, folder):
    expected = _expected(folder)
    got = {(r.envelope_id, r.position): (r.valid, r.reason)
           for r in I.validate_message_bodies(spark, sf_dir(folder)).collect()}
    assert got == {k: (v[0] is None, v[0]) for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("by_record", [False, True])
def test_ingest_matches_rules(spark, folder, by_record):
    expected = _expected(folder, by_record)
    job = I.ingest_trip_envelopes_by_record if by_record else I.ingest_trip_envelopes
    rows = job(spark, sf_dir(folder)).collect()
    got = {(r.envelope_id, r.position): r for r in rows}
    assert set(got) == {k for k, v in expected.items() if v[1]}
    for key, r in got.items():
        parsed = expected[key][3]
        assert (r.region, r.datasource, r.datetime) == (parsed["region"], parsed["datasource"], parsed["datetime"])
        assert (r.origin_lon, r.origin_lat) == parsed["origin"]
        assert (r.destination_lon, r.destination_lat) == parsed["destination"]
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids)
    existing = pq.read_table(f"{sf_dir(folder)}/trips.parquet", columns=["id"]).column(0).to_pylist()
    assert min(ids) > max(existing)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_status_and_reasons(spark, folder):
    expected = _expected(folder)
    rejected = {(r.envelope_id, r.position): r.reason for r in I.ingest_rejected_records(spark, sf_dir(folder)).collect()}
    assert rejected == {k: v[2] for k, v in expected.items() if not v[1]}
    status = {r.envelope_id: (r.records_received, r.records_stored, r.records_rejected)
              for r in I.ingest_status(spark, sf_dir(folder)).collect()}
    want = {}
    for (env, _), v in expected.items():
        a, b, c = want.get(env, (0, 0, 0))
        want[env] = (a + 1, b + int(v[1]), c + int(not v[1]))
    assert status == want
    reasons = I.ingest_reject_reasons(spark, sf_dir(folder)).collect()
    assert sum(r.records for r in reasons) == len(rejected)
    rates = I.sender_reject_rates(spark, sf_dir(folder)).collect()
    assert sum(r.records for r in rates) == len(expected)
    assert sum(r.invalid_records for r in rates) == sum(1 for v in expected.values() if v[0])
    assert sum(r.lost_records for r in rates) == len(rejected)


def test_rerun_stores_nothing_twice(spark, tmp_path):
    store = str(tmp_path / "store")
    first = I.ingest_trip_envelopes(spark, sf_dir("sf0.01"), store=store).collect()
    second = I.ingest_trip_envelopes(spark, sf_dir("sf0.01"), store=store).collect()
    assert sorted(first) == sorted(second)
    assert I.stored_rows(spark, store).count() == len(first)

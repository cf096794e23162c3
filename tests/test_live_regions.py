"""Regions kept current from JSON delivery files, whatever the order and batches in which they arrive.
All deliveries are made up for the test."""

import json
import os
import random

import pytest

from tests.test_ingest_cases import body
from tripspark.operators.store import read_loads
from tripspark.plans.ingest import STATUS, ingest_envelopes
from tripspark.sources import read_saved_envelopes
from tripspark.streaming.live_regions import live_regions, start_live_regions, unreadable_files


def deliveries():
    rng = random.Random(8)
    files = {}
    for i in range(12):
        bodies = [body(region=rng.choice(["Turin", "turin", "Älv", ""]), datasource=f"s{rng.randint(0, 4)}",
                       datetime=rng.choice([None, "2023-01-04T10:00:00", f"2023-01-0{rng.randint(1, 9)}T10:00:00"]))
                  for _ in range(rng.randint(1, 6))]
        if i in (3, 7):
            bodies.append("{cut off")  # takes its whole delivery down
        records = [{"messageId": f"m{i}-{k}", "body": text, "attributes": {"SenderId": "a"}} for k, text in enumerate(bodies)]
        files[f"d{i}"] = json.dumps({"Records": records}, indent=2, ensure_ascii=False)
    return files


def plain_regions(files):
    """``region: (trips, datetime, datasource)`` from all good deliveries."""
    latest, trips = {}, {}
    for name, text in files.items():
        bodies = [r["body"] for r in json.loads(text)["Records"]]
        if "{cut off" in bodies:
            continue
        for k, trip in enumerate(map(json.loads, bodies)):
            region, time = trip["region"], trip["datetime"]
            trips[region] = trips.get(region, 0) + 1
            latest[region] = max(latest.get(region, ()), (time is None, time or "", name, k, trip["datasource"]))
    return {r: (trips[r], last[1] or None, last[4]) for r, last in latest.items()}


@pytest.mark.parametrize("seed, per_batch", [(1, 1), (2, 5), (3, None)])
def test_any_order_and_a_restart_give_the_same_table(spark, tmp_path, seed, per_batch):
    files, folder, store = deliveries(), tmp_path / "arriving", str(tmp_path / "store")
    folder.mkdir()
    names = list(files)
    random.Random(seed).shuffle(names)
    broken = {"broken": "{", "other": '{"Messages": []}', "empty": ""}
    for half in (names[:7], names[7:] + list(broken)):  # the second half arrives after a stop
        for age, name in enumerate(half):
            (folder / f"{name}.json").write_text({**files, **broken}[name], encoding="utf-8")
            os.utime(folder / f"{name}.json", (1e9 + age, 1e9 + age))
        start_live_regions(spark, str(folder), store, str(tmp_path / "checkpoint"), max_files=per_batch).awaitTermination()
    found = {r.region: (r.trips, r.datetime and r.datetime.isoformat(), r.datasource) for r in live_regions(spark, store).collect()}
    assert found == plain_regions(files)
    assert {r.file_name for r in unreadable_files(spark, store).collect()} >= {"broken.json", "other.json"}
    assert read_loads(spark, f"{store}/status", STATUS).count() == len(files)


def test_replay_names_an_unreadable_file(spark, tmp_path):
    (tmp_path / "d9.json").write_text("{")
    with pytest.raises(Exception, match="d9.json"):
        ingest_envelopes(spark, read_saved_envelopes(spark, str(tmp_path)), str(tmp_path / "store"), "one")

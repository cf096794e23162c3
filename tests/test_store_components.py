"""Loads that stop in mid-commit, and components of long chains."""

import random

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from tripspark.operators import components, store

ROWS = StructType([StructField("id", LongType())])


def test_a_load_stopped_before_its_commit_is_invisible_and_can_be_rerun(spark, tmp_path, monkeypatch):
    table, rows = str(tmp_path / "table"), spark.range(149)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "publish_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            store.append_load(spark, rows, table, "first")
    assert store.read_loads(spark, table, ROWS).count() == 0
    assert store.append_load(spark, rows, table, "first")
    assert not store.append_load(spark, rows, table, "first")
    assert store.read_loads(spark, table, ROWS).count() == 149


def test_only_one_of_two_attempts_is_published(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    assert store.append_load(spark, spark.range(3), table, "first")
    monkeypatch.setattr(store, "load_committed", lambda *_: False)  # as if both had started together
    assert not store.append_load(spark, spark.range(5), table, "first")
    assert store.read_loads(spark, table, ROWS).count() == 3


@pytest.mark.parametrize("length", [130, 4000])
def test_rounds_grow_far_more_slowly_than_a_chain(spark, monkeypatch, length):
    ids = random.Random(1).sample(range(length), length)
    rounds, digest = [], components._digest
    monkeypatch.setattr(components, "_digest", lambda edges: rounds.append(1) or digest(edges))
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = components.connected_components(spark, edges).collect()
    assert len(found) == length and {r.component for r in found} == {0}
    assert len(rounds) <= 16

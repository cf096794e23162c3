import math
import os
import tempfile

import duckdb
import pytest

from tripspark.session import build_session

TABLES = ["trips", "trip_envelopes", "sample_trips", "box_requests", "region_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    """A data folder inside TEST_DATA_DIR; tests on an absent folder are skipped."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder in TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripspark-tests-")
    session = build_session("local[4]", "tripspark-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch + "/checkpoints",
                                   "spark.tripspark.store": scratch + "/store",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_rows(data_dir: str, sql: str, views: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((x is not None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_rows_equal(actual, expected, ordered=False, rel=1e-9, abs_tol=1e-6):
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{a} != {e}"
            else:
                assert x == y, f"{a} != {e}"


def assert_matches_sql(df, data_dir: str, sql: str, ordered=False, **kw):
    assert_rows_equal([tuple(r) for r in df.collect()], duck_rows(data_dir, sql), ordered=ordered, **kw)

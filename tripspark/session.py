"""Session construction and the shared folder that jobs write into.

Jobs that persist results (ingested trips, rejects, status tables, exported
documents, streaming checkpoints) write below one *store* folder.  On a
cluster this must be shared storage, so it is taken from the session:
``spark.tripspark.store`` if set, otherwise a ``tripspark`` folder inside
``spark.checkpoint.dir``.  Only when neither is set and Spark runs in local
mode (tests, a laptop) is a fresh temporary folder used.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

STORE_CONF = "spark.tripspark.store"


def build_session(master: str | None = None, app_name: str = "tripspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way every job here expects.

    Times are zone-free (``timestamp_ntz``); the session zone is pinned to UTC
    so that formatting never shifts them.  AQE stays on so that shuffle
    partition counts and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on whatever file system it names."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def publish_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename the folder ``source`` to ``target`` in one step.  False, with
    nothing moved, if another run has published ``target`` meanwhile."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    files = hadoop.FileContext.getFileContext(old.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(old, new, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError:
        if path_exists(spark, target):
            return False
        raise
    return True


def discard_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has made itself."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def store_root(spark: SparkSession) -> str:
    """The shared folder below which jobs keep their tables and checkpoints."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/tripspark"
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tripspark-")
        spark.conf.set(STORE_CONF, local)
        return local
    raise RuntimeError(
        f"Set {STORE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, writing into the shared store."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(store_root(spark) + "/_checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"

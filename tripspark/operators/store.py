"""The stored trips table and other tables that jobs append to.

A stored table is a Parquet folder with one partition per *load*:
``<table>/load=<load_id>/``.  Each attempt to write a load goes to a hidden
folder of its own, which a single rename publishes under the load's name.
Readers see a load whole or not at all; after a stop at any point, the rerun
writes a new attempt; appending a published load again does nothing.  The
store's file system must rename folders atomically, as HDFS and local disks
do.  Nothing in a table is ever deleted or overwritten.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark import schema
from tripspark.session import discard_folder, list_dir_names, path_exists, publish_folder

_LOAD_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def load_path(table: str, load_id: str) -> str:
    if not _LOAD_ID.match(load_id):
        raise ValueError(f"load id {load_id!r} must be letters, digits, '.', '_' or '-'")
    return f"{table.rstrip('/')}/load={load_id}"


def load_committed(spark: SparkSession, table: str, load_id: str) -> bool:
    return path_exists(spark, load_path(table, load_id))


def append_load(spark: SparkSession, rows: DataFrame, table: str, load_id: str) -> bool:
    """Write ``rows`` as load ``load_id`` of ``table`` unless that load is
    already committed.  Returns True if this call published it."""
    target = load_path(table, load_id)
    if load_committed(spark, table, load_id):
        return False
    attempt = f"{table.rstrip('/')}/_attempts/{load_id}-{uuid.uuid4().hex}"
    rows.write.parquet(attempt)
    return publish_folder(spark, attempt, target)


@contextmanager
def staged(rows: DataFrame, store: str, load_id: str) -> Iterator[DataFrame]:
    """``rows`` computed once and kept below ``store`` while the block runs, so
    that a load's tables are all written from the same rows, and a lost
    executor costs no recomputation.  ``part`` and ``place`` say where each row
    was written."""
    spark = rows.sparkSession
    path = f"{store.rstrip('/')}/staged/{load_id}-{uuid.uuid4().hex}"
    rows = rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        discard_folder(spark, path)


def dense_ids(rows: DataFrame, start: int) -> DataFrame:
    """``id`` for ``staged`` rows: ``start`` and up, without gaps.  Each written
    part begins where the parts before it end, so only the parts' counts (one
    row per writing task) are ever summed in one place."""
    counts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", (F.lit(start - 1) + F.coalesce(earlier, F.lit(0))).alias("_before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("place"))
    return (rows.withColumn("_nth", within).join(F.broadcast(offsets), "part")
            .withColumn("id", F.col("_before") + F.col("_nth")).drop("_before", "_nth"))


def read_loads(spark: SparkSession, table: str, struct: StructType,
               load_ids: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` (all loads, or only ``load_ids``), without the
    partition column.  An absent table reads as empty."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], struct)
    if load_ids is None:
        df = spark.read.schema(struct).option("basePath", table).parquet(table)
        return df.select(*struct.fieldNames())
    # Only the named loads' folders are listed and read.
    present = {n.split("=", 1)[1] for n in list_dir_names(spark, table) if n.startswith("load=")}
    paths = [load_path(table, n) for n in load_ids if n in present]
    if not paths:
        return spark.createDataFrame([], struct)
    df = spark.read.schema(struct).option("basePath", table).parquet(*paths)
    return df.select(*struct.fieldNames())


def max_id(table: DataFrame) -> int:
    """The largest ``id`` of a table (0 if empty); reads only that column."""
    top = table.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top)


def _marks_table(table: str) -> str:
    return f"{table.rstrip('/')}/_id_marks"


def load_names(spark: SparkSession, table: str) -> set[str]:
    """The published loads of ``table``."""
    return {n.split("=", 1)[1] for n in list_dir_names(spark, table) if n.startswith("load=")}


def _mark_load(spark: SparkSession, table: str, load_id: str, top: int) -> None:
    """Note a published load's largest id, in the name of an empty load of the marks table."""
    append_load(spark, spark.range(0), _marks_table(table), f"{top:019d}.{load_id}")


def id_high_water(spark: SparkSession, table: str) -> int:
    """The largest id stored in ``table``, from the names of its marks: no id
    is read.  Only a load published without its mark (a stop between the two
    writes) is read and marked first."""
    marks = dict(reversed(name.split(".", 1)) for name in load_names(spark, _marks_table(table)))
    for load in load_names(spark, table) - marks.keys():
        marks[load] = max_id(read_loads(spark, table, schema.STORED_TRIPS, [load]))
        _mark_load(spark, table, load, marks[load])
    return max(map(int, marks.values()), default=0)


def append_trip_load(spark: SparkSession, make_rows, table: str, load_id: str, id_floor: int = 0) -> bool:
    """Append load ``load_id`` of the stored trips ``table`` unless it is
    already committed.  ``make_rows(start)`` builds the rows with ids from
    ``start`` up; ``start`` is above ``id_floor`` and every id already in
    the table.  Returns True if this call wrote the load."""
    if load_committed(spark, table, load_id):
        id_high_water(spark, table)
        return False
    start = max(id_floor, id_high_water(spark, table)) + 1
    ids = Observation(f"ids-{uuid.uuid4().hex}")
    append_load(spark, make_rows(start).observe(ids, F.max("id").alias("max_id")), table, load_id)
    # The largest id is observed during the write itself; no second scan.
    _mark_load(spark, table, load_id, ids.get.get("max_id") or start - 1)
    return True


def read_stored_trips(spark: SparkSession, table: str, load_ids: list[str] | None = None) -> DataFrame:
    return read_loads(spark, table, schema.STORED_TRIPS, load_ids)

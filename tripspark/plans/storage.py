"""Table maintenance: reset the trips table, rewrite it clustered by
location, and keep a weekly counts table up to date load by load.

Tables are external Parquet tables in the session catalog.  Nothing is
deleted: a reset or a rewrite points the table at a new folder, so readers
never see a half-written table and earlier files stay for whoever owns
them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark import schema
from tripspark.functions.timeparts import week_start
from tripspark.operators.store import append_load, load_names, read_loads
from tripspark.session import new_run_dir
from tripspark.sources import read_trips

RESET_MODES = ("create_if_absent", "recreate", "truncate")
TRIPS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.TRIPS.fields)


def _empty_folder(spark: SparkSession, folder: str) -> str:
    spark.createDataFrame([], schema.TRIPS).write.mode("errorifexists").parquet(folder)
    return folder


def reset_trips_table(spark: SparkSession, name: str, store: str, mode: str = "truncate") -> DataFrame:
    """Create the trips table if absent, recreate it, or truncate it.

    ``create_if_absent`` leaves an existing table as it is.  ``recreate``
    and ``truncate`` leave the table in place with its columns and no rows,
    by pointing it at a fresh empty folder below ``store``."""
    if mode not in RESET_MODES:
        raise ValueError(f"mode must be one of {RESET_MODES}")
    exists = spark.catalog.tableExists(name)
    fresh = f"{store}/{name}/v-{uuid.uuid4().hex}"
    if not exists:
        spark.sql(f"CREATE TABLE {name} ({TRIPS_DDL}) USING parquet LOCATION '{_empty_folder(spark, fresh)}'")
    elif mode == "recreate":
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} ({TRIPS_DDL}) USING parquet LOCATION '{_empty_folder(spark, fresh)}'")
    elif mode == "truncate":
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_empty_folder(spark, fresh)}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def register_trips_copy(spark: SparkSession, data_dir: str, name: str, store: str) -> None:
    """A catalog table holding a copy of the trips of ``data_dir``."""
    folder = f"{store}/{name}/v-{uuid.uuid4().hex}"
    read_trips(spark, data_dir).write.mode("errorifexists").parquet(folder)
    spark.sql(f"CREATE TABLE {name} ({TRIPS_DDL}) USING parquet LOCATION '{folder}'")


def truncate_trips_table(spark: SparkSession, data_dir: str, mode: str = "truncate") -> DataFrame:
    """Load the trips of ``data_dir`` into a fresh catalog table, then reset
    it with ``mode`` and return what the table holds afterwards."""
    store = new_run_dir(spark, "trips_tables")
    name = f"trips_{uuid.uuid4().hex[:12]}"
    register_trips_copy(spark, data_dir, name, store)
    return reset_trips_table(spark, name, store, mode).select(*schema.TRIP_COLUMNS)


def _z_order(lon: str, lat: str, bits: int = 16):
    """Morton code of a point: 16-bit longitude and latitude interleaved,
    so nearby points get nearby codes; null for a null point."""
    scale = (1 << bits) - 1
    qx = F.floor((F.col(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(scale)).cast("long")
    qy = F.floor((F.col(lat) + F.lit(90.0)) / F.lit(180.0) * F.lit(scale)).cast("long")
    code = F.lit(0).cast("long")
    for i in range(bits):
        code = code.bitwiseOR(F.shiftleft(F.shiftright(qx, i).bitwiseAND(F.lit(1)), 2 * i))
        code = code.bitwiseOR(F.shiftleft(F.shiftright(qy, i).bitwiseAND(F.lit(1)), 2 * i + 1))
    return code


def write_clustered(trips: DataFrame, folder: str, by: str = "origin", files: int | None = None) -> None:
    """Write ``trips`` into ``folder`` range-partitioned and sorted by the
    Morton code of one end, so each file covers a compact area and Parquet
    min/max statistics let box and distance filters skip files."""
    if by not in ("origin", "destination"):
        raise ValueError("by must be 'origin' or 'destination'")
    n = files or int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = trips.withColumn("_cell", _z_order(f"{by}_lon", f"{by}_lat"))
    (keyed.repartitionByRange(n, "_cell").sortWithinPartitions("_cell", f"{by}_lat")
     .drop("_cell").write.mode("errorifexists").parquet(folder))


def cluster_table_by_location(spark: SparkSession, name: str, store: str, by: str = "origin") -> DataFrame:
    """Rewrite catalog table ``name`` clustered by location and switch the
    table to the new copy once it is completely written."""
    folder = f"{store}/{name}/v-{uuid.uuid4().hex}"
    write_clustered(spark.table(name), folder, by)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def cluster_trips_by_location(spark: SparkSession, data_dir: str, by: str = "origin") -> DataFrame:
    """Copy the trips of ``data_dir`` into a catalog table, rewrite it
    clustered by ``by`` location, and return the rows read back."""
    store = new_run_dir(spark, "trips_tables")
    name = f"trips_{uuid.uuid4().hex[:12]}"
    register_trips_copy(spark, data_dir, name, store)
    return cluster_table_by_location(spark, name, store, by).select(*schema.TRIP_COLUMNS)


WEEKLY_COUNTS = StructType().add("region", "string").add("week_start", "timestamp_ntz").add("trips", "long")
DAY_COUNTS = StructType([*WEEKLY_COUNTS.fields]).add("day", "date").add("day_trips", "long")


def merge_weekly_counts(spark: SparkSession, trips: DataFrame, table: str) -> DataFrame:
    """Merge trips into a stored table of weekly counts per region.

    Trips count by the calendar date of ``ingested_at``.  ``<table>/days``
    keeps each date's counts; where a date comes again with more trips than
    before, the fuller counts replace the earlier ones, and otherwise nothing
    changes.  ``<table>/weekly`` then gets a new version of the merged table,
    one row per region and week.  Both are published whole, so a run that was
    stopped can simply be repeated.  One merge may run at a time."""
    counts = (trips.where(F.col("datetime").isNotNull())
              .groupBy(F.to_date("ingested_at").alias("day"), "region", week_start("datetime").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("trips")))
    days = f"{table}/days"
    known = read_loads(spark, days, DAY_COUNTS).groupBy("day").agg(F.max("day_trips").alias("known"))
    fuller = (counts.groupBy("day").agg(F.sum("trips").alias("day_trips")).join(known, "day", "left")
              .where("known is null or day_trips > known").drop("known"))
    version = f"{len(load_names(spark, days)):09d}"
    append_load(spark, counts.join(fuller, "day").select(*DAY_COUNTS.fieldNames()), days, version)

    stored = read_loads(spark, days, DAY_COUNTS)
    newest = stored.groupBy("day").agg(F.max("day_trips").alias("day_trips"))
    weekly = (stored.join(newest, ["day", "day_trips"]).groupBy("region", "week_start")
              .agg(F.sum("trips").alias("trips")))
    append_load(spark, weekly, f"{table}/weekly", version)
    return weekly_counts_table(spark, table)


def weekly_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a merged table of weekly counts."""
    versions = load_names(spark, f"{table}/weekly")
    return read_loads(spark, f"{table}/weekly", WEEKLY_COUNTS, [max(versions)] if versions else [])


def merge_weekly_region_counts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the trips of ``data_dir``, load by load, into a weekly counts table."""
    table = table or new_run_dir(spark, "weekly_region_counts") + "/counts"
    return merge_weekly_counts(spark, read_trips(spark, data_dir), table)


# Reference SQL: the rewritten table holds exactly the input rows; a
# truncated table holds none; the merged counts equal counting at once.
CLUSTER_TRIPS_BY_LOCATION_SQL = "SELECT * FROM trips"
RESET_TRIPS_TABLE_SQL = "SELECT * FROM trips WHERE false"
MERGE_WEEKLY_REGION_COUNTS_SQL = """
SELECT region, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS week_start, count(*) AS trips
FROM trips WHERE datetime IS NOT NULL GROUP BY ALL
"""

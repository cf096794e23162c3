"""Each region's trip count and latest trip, kept current while deliveries arrive as JSON files.

Every micro-batch is ingested as one load, like any delivery.  Then the
regions that it touched get a new row: their totals from earlier batches, with
the batch's stored trips added.  A count is a sum and the latest trip a
maximum, so the order of arrival doesn't matter.  Loads are published once, so
neither does a restart.  Files that aren't deliveries are listed by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tripspark.operators.store import append_load, load_committed, max_id, read_loads
from tripspark.plans.ingest import ingest_envelopes
from tripspark.sources import stream_saved_envelopes
from tripspark.streaming.jobs import _epoch, _run, _struct, latest_changes

LIVE_REGIONS = _struct("region string, trips bigint, datetime timestamp_ntz, datasource string, "
                       "envelope_id string, position int")
UNREADABLE = StructType([StructField("file_name", StringType())])

_LATEST = ["datetime", "envelope_id", "position", "datasource"]


def region_totals(rows: DataFrame) -> DataFrame:
    """Rows in the layout of ``LIVE_REGIONS`` summed up per region.  The latest trip has the greatest
    time, no time being the latest of all; then the greatest delivery id and position decide."""
    latest = F.struct(F.col("datetime").isNull().alias("untimed"), *_LATEST)
    totals = rows.groupBy("region").agg(F.sum("trips").alias("trips"), F.max(latest).alias("latest"))
    return totals.select("region", "trips", *[f"latest.{c}" for c in _LATEST]).select(*LIVE_REGIONS.fieldNames())


def start_live_regions(spark: SparkSession, folder: str, store: str, checkpoint: str, existing: DataFrame | None = None,
                       max_files: int | None = None, available_now: bool = True,
                       processing_time: str = "1 second") -> StreamingQuery:
    """Ingest the deliveries saved in ``folder`` as they arrive, and keep ``live_regions`` current.

    Stored trips, rejected records and status rows go to the tables of ``ingest_envelopes`` below
    ``store``, names of unreadable files to ``store/unreadable``.  A bad delivery or file never stops
    later ones.  ``existing``: a trips table whose ids the new trips must not repeat."""
    floor = max_id(existing) if existing is not None else 0
    regions = f"{store}/regions"

    def each_batch(batch: DataFrame, number: int) -> None:
        load = _epoch(number)
        unreadable = batch.where("records is null").select(F.concat("envelope_id", F.lit(".json")).alias("file_name"))
        append_load(spark, unreadable, f"{store}/unreadable", load)
        stored = ingest_envelopes(spark, batch.where("records is not null"), store, load, existing=floor)
        if load_committed(spark, regions, load):
            return
        new = region_totals(stored.withColumn("trips", F.lit(1)))
        earlier = latest_changes(spark, regions, LIVE_REGIONS, ["region"], upto=number - 1)
        touched = earlier.join(new.select("region"), "region", "left_semi").unionByName(new)
        append_load(spark, region_totals(touched).withColumn("_epoch", F.lit(number).cast("long")), regions, load)

    stream = stream_saved_envelopes(spark, folder, max_files)
    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now, processing_time)


def live_regions(spark: SparkSession, store: str) -> DataFrame:
    """Per region: its stored trips, and the time and datasource of the latest."""
    return (latest_changes(spark, f"{store}/regions", LIVE_REGIONS, ["region"])
            .select("region", "trips", "datetime", "datasource"))


def unreadable_files(spark: SparkSession, store: str) -> DataFrame:
    """Names of the files that held no delivery."""
    return read_loads(spark, f"{store}/unreadable", UNREADABLE)

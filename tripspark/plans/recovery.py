"""Good messages that were lost with a bad delivery, brought back once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark import schema
from tripspark.operators.ingest import TRIP_FIELDS, check_each_record, judged_records
from tripspark.operators.store import (
    append_load,
    append_trip_load,
    dense_ids,
    load_committed,
    max_id,
    read_loads,
    read_stored_trips,
    staged,
)
from tripspark.session import new_run_dir
from tripspark.sources import read_envelopes, read_trips

RECOVERED = T.StructType([
    T.StructField("envelope_id", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("message_id", T.StringType()), *[f for f in schema.TRIPS.fields if f.name in TRIP_FIELDS],
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType())])


def lost_messages(records: DataFrame, known: DataFrame) -> DataFrame:
    """The valid record to bring back for each message that has one, but none
    that is stored: the first received, then the least delivery id and position.

    ``records`` are judged ones; ``known`` holds ``envelope_id, position`` of
    records stored since.  Records with one ``message_id`` are one message; a
    record without one is a message of its own."""
    since = known.select("envelope_id", "position", F.lit(True).alias("_since")).distinct()
    records = records.join(since, ["envelope_id", "position"], "left")
    stored = F.col("stored") | F.col("_since").isNotNull()
    there = records.where(stored & F.col("message_id").isNotNull()).select("message_id").distinct()
    # Few records get this far, so only they are put in order.
    lost = records.where(F.col("reason").isNull() & ~stored).join(there, "message_id", "left_anti")
    own = F.when(F.col("message_id").isNull(), F.struct("envelope_id", "position"))
    first = Window.partitionBy("message_id", own).orderBy("received_at", "envelope_id", "position")
    return lost.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").drop("_nth", "_since")


def recover_messages(spark: SparkSession, envelopes: DataFrame, store: str, load_id: str,
                     existing: DataFrame | None = None) -> DataFrame:
    """Append the lost messages of ``envelopes`` to ``store/trips`` with new ids,
    and return them.

    They are listed in ``store/recovered`` first, and stored from there: a rerun
    of a stopped load stores the same ones, and later loads leave them out."""
    table = f"{store}/recovered"
    if not load_committed(spark, table, load_id):
        stored = read_stored_trips(spark, f"{store}/trips").select(
            F.col("source_id").alias("envelope_id"), F.col("source_pos").cast("int").alias("position"))
        known = stored.union(read_loads(spark, table, RECOVERED).select("envelope_id", "position"))
        with staged(check_each_record(envelopes), store, load_id) as checked:
            append_load(spark, lost_messages(judged_records(checked), known).select(*RECOVERED.fieldNames()), table, load_id)
    found = read_loads(spark, table, RECOVERED, [load_id])
    append_trip_load(spark, lambda start: dense_ids(found, start).select(
        "id", *TRIP_FIELDS, F.col("received_at").alias("ingested_at"), F.col("envelope_id").alias("source_id"),
        F.col("position").cast("bigint").alias("source_pos")), f"{store}/trips", load_id, max_id(existing) if existing is not None else 0)
    return found.select("envelope_id", "position", "message_id", *TRIP_FIELDS)


def recover_lost_trips(spark: SparkSession, data_dir: str, store: str | None = None, load_id: str = "recovered") -> DataFrame:
    """The messages lost with the folder's bad deliveries, stored after all."""
    return recover_messages(spark, read_envelopes(spark, data_dir), store or new_run_dir(spark, "recover_lost_trips"), load_id,
                            existing=read_trips(spark, data_dir).select("id"))

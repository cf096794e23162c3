"""Ingestion jobs: queue deliveries and trip CSV rows into stored trips.

``ingest_envelopes`` is the one ingestion path; batch jobs, the replay of
saved files and the streaming job all call it.  Accepted rows are appended
to a stored trips table as one load, rejected records to a rejects table,
and per-delivery status rows to a status table.  Loads are idempotent (see
``operators.store``), so a rerun after a stop stores nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark import schema
from tripspark.operators.ingest import (
    TRIP_FIELDS,
    check_each_record,
    checked_records,
    judged_records,
    parse_point,
    parse_time,
    stored_trip_rows,
)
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
from tripspark.sources import read_csv_rows, read_envelopes, read_saved_envelopes, read_trip_csv_files, read_trips

STATUS = T.StructType([
    T.StructField("envelope_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("records_received", T.LongType()),
    T.StructField("records_stored", T.LongType()),
    T.StructField("records_rejected", T.LongType()),
])

def ingest_envelopes(spark: SparkSession, envelopes: DataFrame, store: str, load_id: str,
                     on_invalid: str = "reject_batch", existing: DataFrame | int | None = None,
                     on_status: Callable[[dict], None] | None = None) -> DataFrame:
    """Check ``envelopes`` and append the load to the tables under ``store``:
    ``trips`` (accepted rows with new ids), ``rejects`` (every record not
    stored, with its reason) and ``status`` (one row per delivery).

    New ids start above the largest id in ``store/trips`` (kept as small
    per-load marks) and above ``existing``: the table the trips join, if
    separate, or its largest id.  Returns the stored rows of this load,
    read back.

    ``on_status`` is pushed the load's totals (deliveries, records received,
    stored and rejected) once its status rows commit, instead of clients
    polling the status table.  The totals are observed while the status
    rows are written, and a load that was already committed is not pushed
    again."""
    if load_committed(spark, f"{store}/status", load_id):  # the last of the tables
        return stored_rows(spark, store, [load_id])
    floor = existing if isinstance(existing, int) else (max_id(existing) if existing is not None else 0)
    with staged(check_each_record(envelopes), store, load_id) as checked:
        records = judged_records(checked, on_invalid)
        append_trip_load(spark, lambda start: stored_trip_rows(records, start), f"{store}/trips", load_id, floor)
        rejected = records.where(~F.col("stored")).select(
            "envelope_id", "position", "message_id", F.col("lost_reason").alias("reason"), "body")
        append_load(spark, rejected, f"{store}/rejects", load_id)
        status = records.groupBy("envelope_id", "received_at").agg(
            F.count(F.lit(1)).alias("records_received"),
            F.count(F.when(F.col("stored"), True)).alias("records_stored"),
            F.count(F.when(~F.col("stored"), True)).alias("records_rejected"))
        totals = Observation(f"status-{uuid.uuid4().hex}")
        status = status.observe(totals, F.count(F.lit(1)).alias("deliveries"),
                                F.sum("records_received").alias("received"),
                                F.sum("records_stored").alias("stored"),
                                F.sum("records_rejected").alias("rejected"))
        if append_load(spark, status, f"{store}/status", load_id) and on_status is not None:
            on_status({"load": load_id, **{k: v or 0 for k, v in totals.get.items()}})
    return stored_rows(spark, store, [load_id])


def stored_rows(spark: SparkSession, store: str, load_ids: list[str] | None = None) -> DataFrame:
    """Stored trips of the given loads, keyed by delivery and position."""
    return read_stored_trips(spark, f"{store}/trips", load_ids).select(
        F.col("source_id").alias("envelope_id"), F.col("source_pos").cast("int").alias("position"),
        "id", *TRIP_FIELDS)


def ingest_trip_envelopes(spark: SparkSession, data_dir: str, store: str | None = None,
                          load_id: str = "trip_envelopes") -> DataFrame:
    """Ingest every delivery, rejecting whole deliveries on a validation
    failure and losing 500-record blocks on a coercion failure."""
    store = store or new_run_dir(spark, "ingest_trip_envelopes")
    return ingest_envelopes(spark, read_envelopes(spark, data_dir), store, load_id,
                            existing=read_trips(spark, data_dir).select("id"))


def ingest_trip_envelopes_by_record(spark: SparkSession, data_dir: str, store: str | None = None,
                                    load_id: str = "trip_envelopes") -> DataFrame:
    """Ingest record by record: keep every message that passes on its own."""
    store = store or new_run_dir(spark, "ingest_trip_envelopes_by_record")
    return ingest_envelopes(spark, read_envelopes(spark, data_dir), store, load_id, on_invalid="reject_row",
                            existing=read_trips(spark, data_dir).select("id"))


def replay_envelope_files(spark: SparkSession, folder: str, data_dir: str | None = None,
                          store: str | None = None, load_id: str = "saved_envelopes") -> DataFrame:
    """Re-ingest deliveries saved as multi-line JSON files, one per file,
    named ``<envelope_id>.json``."""
    store = store or new_run_dir(spark, "replay_saved_envelope_files")
    existing = read_trips(spark, data_dir).select("id") if data_dir else None
    return ingest_envelopes(spark, read_saved_envelopes(spark, folder), store, load_id, existing=existing)


def validate_message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record checked on its own: valid, or the first failing check."""
    recs = checked_records(read_envelopes(spark, data_dir), "reject_row")
    return recs.select("envelope_id", "position", "message_id",
                       F.col("reason").isNull().alias("valid"), "reason")


def ingest_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record envelope ingestion does not store, with the reason."""
    recs = checked_records(read_envelopes(spark, data_dir))
    return recs.where(~F.col("stored")).select("envelope_id", "position", "message_id",
                                               F.col("lost_reason").alias("reason"), "body")


def ingest_status(spark: SparkSession, data_dir: str, store: str | None = None,
                  load_id: str = "trip_envelopes") -> DataFrame:
    """Per delivery: records received, stored and rejected, published to a
    status table by the ingestion run and read back from it."""
    store = store or new_run_dir(spark, "ingest_status")
    ingest_envelopes(spark, read_envelopes(spark, data_dir), store, load_id,
                     existing=read_trips(spark, data_dir).select("id"))
    return read_loads(spark, f"{store}/status", STATUS, [load_id])


def ingest_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per arrival day and reason."""
    recs = checked_records(read_envelopes(spark, data_dir))
    return (recs.where(~F.col("stored"))
            .groupBy(F.to_date("received_at").alias("received_date"), F.col("lost_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("records")))


def sender_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: records sent, records bad on their own, records lost."""
    recs = checked_records(read_envelopes(spark, data_dir))
    return recs.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("invalid_records"),
        F.count(F.when(~F.col("stored"), True)).alias("lost_records"))


def delivered_records(envelopes: DataFrame) -> DataFrame:
    """One row per delivered record with its delivery's id and arrival time."""
    return envelopes.select("envelope_id", "received_at", F.posexplode("records").alias("position", "r")).select(
        "envelope_id", "received_at", "position", F.col("r.message_id").alias("message_id"),
        F.col("r.body").alias("body"), F.col("r.md5_of_body").alias("md5_of_body"))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once.  ``same_body`` compares the
    least and greatest body, which keeps the aggregation partial."""
    recs = delivered_records(read_envelopes(spark, data_dir))
    groups = recs.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("envelope_id").alias("envelopes"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        ((F.min("body") == F.max("body")) & (F.count("body") == F.count(F.lit(1)))).alias("same_body"))
    return groups.where(F.col("deliveries") >= 2)


REDELIVERED_MESSAGES_SQL = """
WITH r AS (SELECT envelope_id, received_at, unnest(records) AS rec FROM trip_envelopes)
SELECT rec.message_id AS message_id, count(*) AS deliveries, count(DISTINCT envelope_id) AS envelopes,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT rec.body) = 1 AND count(rec.body) = count(*) AS same_body
FROM r GROUP BY rec.message_id HAVING count(*) >= 2
"""


def envelope_checksum_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose body does not match the MD5 sent with it."""
    recs = delivered_records(read_envelopes(spark, data_dir)).withColumn("body_md5", F.md5("body"))
    matches = F.coalesce(F.lower("md5_of_body") == F.col("body_md5"), F.lit(False))
    return recs.where(~matches).select("envelope_id", "position", "message_id", "md5_of_body", "body_md5")


ENVELOPE_CHECKSUM_MISMATCHES_SQL = """
WITH r AS (SELECT envelope_id, generate_subscripts(records, 1) - 1 AS position, unnest(records) AS rec
           FROM trip_envelopes)
SELECT envelope_id, CAST(position AS INTEGER) AS position, rec.message_id AS message_id,
       rec.md5_of_body AS md5_of_body, md5(rec.body) AS body_md5
FROM r WHERE NOT coalesce(lower(rec.md5_of_body) = md5(rec.body), false)
"""

# A CSV time: date, one space, clock; no fraction, no zone.
CSV_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_csv_header() -> Column:
    """True for a line whose fields equal their names."""
    return reduce(and_, [F.coalesce(F.col(name) == F.lit(name), F.lit(False)) for name in schema.CSV_FIELDS])


def checked_csv_fields(rows: DataFrame) -> DataFrame:
    """``rows`` of CSV text with the parsed trip fields and ``bad_label``,
    ``bad_point`` and ``bad_time``.  The text of points and time stays as
    ``raw_*``.  Points and time are trimmed; a null stays null.  Each line
    stands alone, so this is a pure projection."""
    strip = lambda c: F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    o_lon, o_lat, o_ok = parse_point(strip("origin_coord"))
    d_lon, d_lat, d_ok = parse_point(strip("destination_coord"))
    ts, t_ok = parse_time(strip("datetime"), CSV_TIME_PATTERN)
    fails = lambda ok: ~F.coalesce(ok, F.lit(True))
    others = [c for c in rows.columns if c not in schema.CSV_FIELDS]
    return rows.select(*others, "region", o_lon.alias("origin_lon"), o_lat.alias("origin_lat"),
                       d_lon.alias("destination_lon"), d_lat.alias("destination_lat"), ts.alias("datetime"), "datasource",
                       (fails(F.length("region") <= 255) | fails(F.length("datasource") <= 255)).alias("bad_label"),
                       (fails(o_ok) | fails(d_ok)).alias("bad_point"), fails(t_ok).alias("bad_time"),
                       *[F.col(c).alias(f"raw_{c}") for c in schema.CSV_FIELDS[1:4]])


def _append_csv_trips(spark: SparkSession, good: DataFrame, store: str, load_id: str, existing: DataFrame | None) -> None:
    """Append staged CSV lines to ``store/trips`` with new ids."""
    append_trip_load(spark, lambda start: dense_ids(good, start).select(
        "id", *TRIP_FIELDS, F.localtimestamp().alias("ingested_at"), F.col("file_name").alias("source_id"),
        F.col("line_no").alias("source_pos")), f"{store}/trips", load_id, max_id(existing) if existing is not None else 0)


def load_csv_rows(spark: SparkSession, rows: DataFrame, store: str, load_id: str,
                  existing: DataFrame | None = None) -> DataFrame:
    """Append the valid CSV lines as one load of ``store/trips`` and the
    others to ``store/rejects``; return the loaded rows read back.  Repeated
    header lines are dropped."""
    reason = F.when(F.col("bad_point"), "bad_point").when(F.col("bad_time"), "bad_time").when(F.col("bad_label"), "bad_label")
    if not load_committed(spark, f"{store}/rejects", load_id):
        with staged(checked_csv_fields(rows.where(~is_csv_header())).withColumn("reason", reason), store, load_id) as checked:
            _append_csv_trips(spark, checked.where(F.col("reason").isNull()), store, load_id, existing)
            append_load(spark, checked.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "reason", "region", *[F.col(f"raw_{c}").alias(c) for c in schema.CSV_FIELDS[1:4]],
                "datasource"), f"{store}/rejects", load_id)
    return read_stored_trips(spark, f"{store}/trips", [load_id]).select(
        F.col("source_id").alias("file_name"), F.col("source_pos").alias("line_no"), "id", *TRIP_FIELDS)


CSV_LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                          T.StructField("status", T.StringType()),
                          *[f for f in schema.TRIPS.fields if f.name in TRIP_FIELDS]])


def load_raw_csv_files(spark: SparkSession, folder: str, store: str, load_id: str = "csv_files",
                       existing: DataFrame | None = None) -> DataFrame:
    """Load a folder of raw trip CSV files and account for every line after
    each file's first, by file and line number.

    ``status`` is the first that applies: bad_line (not five fields), header
    (repeated inside the file), bad_label, bad_point, bad_time, else loaded.
    Loaded lines go to ``store/trips`` with new ids, rejected ones with their
    text to ``store/rejects``, and the account to ``store/lines``, which is
    returned; its points and times are null unless the line was loaded."""
    if not load_committed(spark, f"{store}/lines", load_id):
        status = (F.when(~F.col("well_formed"), "bad_line").when(F.col("header"), "header").when(F.col("bad_label"), "bad_label")
                  .when(F.col("bad_point"), "bad_point").when(F.col("bad_time"), "bad_time").otherwise("loaded"))
        rows = read_trip_csv_files(spark, folder).where("line_no > 1").withColumn("header", is_csv_header())
        with staged(checked_csv_fields(rows).withColumn("status", status), store, load_id) as checked:
            loaded = F.col("status") == "loaded"
            _append_csv_trips(spark, checked.where(loaded), store, load_id, existing)
            append_load(spark, checked.where(F.col("status").startswith("bad_")).select(
                "file_name", "line_no", F.col("status").alias("reason"), "line"), f"{store}/rejects", load_id)
            labels = ("region", "datasource")
            append_load(spark, checked.select("file_name", "line_no", "status", *[
                F.when(F.col("well_formed") if c in labels else loaded, F.col(c)).alias(c) for c in TRIP_FIELDS]),
                f"{store}/lines", load_id)
    return read_loads(spark, f"{store}/lines", CSV_LINES, [load_id])


def load_trips_csv(spark: SparkSession, data_dir: str, store: str | None = None,
                   load_id: str = "sample_trips") -> DataFrame:
    """Load trip CSV rows (all text) into typed, stored trips."""
    store = store or new_run_dir(spark, "load_trips_csv")
    return load_csv_rows(spark, read_csv_rows(spark, data_dir), store, load_id,
                         existing=read_trips(spark, data_dir).select("id"))


def regions_for_datasource_csv(spark: SparkSession, data_dir: str, datasource: str = "cheap_mobile",
                               store: str | None = None) -> DataFrame:
    """Load the CSV rows into their own table, then count per region the
    loaded trips of one datasource, largest first."""
    store = store or new_run_dir(spark, "csv_trips")
    loaded = load_csv_rows(spark, read_csv_rows(spark, data_dir), store, "sample_trips")
    return (loaded.where(F.col("datasource") == F.lit(datasource))
            .groupBy("region").agg(F.count(F.lit(1)).alias("region_count"))
            .orderBy(F.col("region_count").desc(), F.col("region").asc_nulls_first()))

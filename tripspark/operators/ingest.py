"""Check queue deliveries and turn their messages into trips.

A delivery (envelope) holds records whose ``body`` is a trip message as JSON
text.  Each record is checked on its own:

- validation: the body is a JSON object (no repeated keys) holding
  ``region``, ``origin_coord``, ``destination_coord``, ``datetime`` and
  ``datasource``, with ``region`` and ``datasource`` strings of at most 255
  characters (empty allowed, extra keys ignored);
- coercion: each point is JSON null or exactly ``POINT (lon lat)`` with plain
  decimals in range, and ``datetime`` is null or ``yyyy-MM-dd`` then ``T`` or
  a space then ``HH:mm:ss`` with an optional 1-6 digit fraction, naming a
  real calendar time.

The first failing check gives the record's reason: not_json, missing_key,
bad_label, bad_point or bad_time.  By default (``reject_batch``) one
validation failure rejects the whole delivery, and a coercion failure loses
its 500-record block and every later block, as a loader committing 500 rows
at a time would.  ``reject_row`` keeps every record that passes on its own.

Records are exploded and checked with generated code; a delivery's verdict
is a small per-delivery aggregate joined back to its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.operators.store import dense_ids

REQUIRED_KEYS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
VALIDATION_REASONS = ["not_json", "missing_key", "bad_label"]
COERCION_REASONS = ["bad_point", "bad_time"]
BLOCK_SIZE = 500
MAX_LABEL_CHARS = 255
MODES = ("reject_batch", "reject_row")

# A point as the producers write it: POINT (<lon> <lat>), plain decimals.
# Patterns are Java regular expressions; \z anchors at the very end.
POINT_PATTERN = r"^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)\z"
# An ISO-style time without zone: date, 'T' or space, clock, optional fraction.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_point(text: Column) -> tuple[Column, Column, Column]:
    """(lon, lat, ok) of a WKT point text; ok is false for any other shape or
    an out-of-range coordinate, null only for a null text."""
    lon = F.regexp_extract(text, POINT_PATTERN, 1)
    lat = F.regexp_extract(text, POINT_PATTERN, 2)
    lon_d, lat_d = lon.try_cast("double"), lat.try_cast("double")
    ok = F.when(text.isNotNull(),
                text.rlike(POINT_PATTERN) & lon_d.between(-180.0, 180.0) & lat_d.between(-90.0, 90.0))
    return F.when(ok, lon_d), F.when(ok, lat_d), ok


def parse_time(text: Column, pattern: str = TIME_PATTERN) -> tuple[Column, Column]:
    """(timestamp_ntz, ok) of an ISO-style time text; impossible calendar
    times (February 30th, hour 24) fail."""
    ts = F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    ok = F.when(text.isNotNull(), text.rlike(pattern) & ts.isNotNull())
    return F.when(ok, ts), ok


END_MARKER = "end of message"
MESSAGE_STRINGS = "region string, origin_coord string, destination_coord string, datetime string, datasource string"


def with_objects(rows: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v``, the message text of column ``body`` as a variant: null unless it is one JSON object."""
    # The parser ignores text after the first value.  Inside an array, followed
    # by a marker, a body is the only value exactly if the marker comes second and last.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARKER}"]')))
    alone = F.try_variant_get("_l", "$[1]", "string") == END_MARKER
    alone = alone & F.try_variant_get("_l", "$[2]", "variant").isNull() & F.col(body).rlike(r"^\s*\{")
    return rows.select("*", listed.alias("_l")).select(*rows.columns, F.when(alone, F.try_variant_get("_l", "$[0]", "variant")).alias("_v"))


def checked_messages(rows: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` and the parsed trip fields to rows holding a message
    text in column ``body``.

    The body is parsed once to a variant (strict: a repeated key or
    anything but one JSON value fails), each required key's sub-value is
    extracted once, its JSON type read with ``schema_of_variant``, and the
    string values are read in one ``from_json`` pass.  Everything stays in
    generated code."""
    keep = rows.columns
    v = with_objects(rows, body).select("*", F.from_json(F.col(body), MESSAGE_STRINGS).alias("_s"))
    v = v.select("*", *[F.try_variant_get("_v", f"$.{k}", "variant").alias(f"_k_{k}") for k in REQUIRED_KEYS])
    kind = {k: F.schema_of_variant(F.col(f"_k_{k}")) for k in REQUIRED_KEYS}
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | F.col(f"_k_{k}").isNull()
    labels_ok = F.lit(True)
    for k in ("region", "datasource"):
        labels_ok = labels_ok & (kind[k] == "STRING") & (F.length(F.col(f"_s.{k}")) <= MAX_LABEL_CHARS)
    points_ok = F.lit(True)
    parsed = {}
    for k, prefix in (("origin_coord", "origin"), ("destination_coord", "destination")):
        text = F.when(kind[k] == "STRING", F.col(f"_s.{k}"))
        lon, lat, ok = parse_point(text)
        points_ok = points_ok & ((kind[k] == "VOID") | F.coalesce(ok, F.lit(False)))
        parsed[f"{prefix}_lon"], parsed[f"{prefix}_lat"] = lon, lat
    ts, time_ok = parse_time(F.when(kind["datetime"] == "STRING", F.col("_s.datetime")))
    time_ok = (kind["datetime"] == "VOID") | F.coalesce(time_ok, F.lit(False))
    reason = (F.when(F.col("_v").isNull(), "not_json")
              .when(missing, "missing_key")
              .when(~labels_ok, "bad_label")
              .when(~points_ok, "bad_point")
              .when(~time_ok, "bad_time"))
    return v.select(*keep, reason.alias("reason"), F.col("_s.region").alias("region"),
                    *[parsed[c].alias(c) for c in ("origin_lon", "origin_lat", "destination_lon", "destination_lat")],
                    ts.alias("datetime"), F.col("_s.datasource").alias("datasource"))


RECORD_FIELDS = ["position", "message_id", "body", "sender_id", "md5_of_body", "reason", "region",
                 "origin_lon", "origin_lat", "destination_lon", "destination_lat", "datetime", "datasource"]


def _spread(envelopes: DataFrame) -> DataFrame:
    """Spread a load read from fewer splits than the cluster has cores
    (one small file, one micro-batch) so the checks use every core; a
    load already read from many splits keeps them."""
    cores = envelopes.sparkSession.sparkContext.defaultParallelism
    if envelopes.rdd.getNumPartitions() < cores:
        return envelopes.repartition(cores)
    return envelopes


def check_each_record(envelopes: DataFrame) -> DataFrame:
    """One row per delivered record, parsed and checked on its own: ``reason``
    is null when it passes."""
    recs = _spread(envelopes).select("envelope_id", "received_at", F.posexplode("records").alias("position", "r"))
    recs = recs.select("envelope_id", "received_at", "position", F.col("r.message_id").alias("message_id"),
                       F.col("r.body").alias("body"), F.col("r.attributes.sender_id").alias("sender_id"),
                       F.col("r.md5_of_body").alias("md5_of_body"))
    return checked_messages(recs)


def checked_records(envelopes: DataFrame, on_invalid: str = "reject_batch") -> DataFrame:
    """Every delivered record, checked on its own and judged with its delivery."""
    return judged_records(check_each_record(envelopes), on_invalid)


def judged_records(checked: DataFrame, on_invalid: str = "reject_batch") -> DataFrame:
    """Checked records with whether each is ``stored``, and ``lost_reason`` for
    one that is not: its own reason, else batch_rejected or chunk_lost.

    A delivery's verdict (any validation failure; first 500-record block with a
    coercion failure) is a per-delivery aggregate, reduced map-side to about
    one row per delivery and task, joined back on the delivery id; adaptive
    execution broadcasts it when it is small.
    """
    if on_invalid not in MODES:
        raise ValueError(f"on_invalid must be one of {MODES}")
    extra = [c for c in ("part", "place") if c in checked.columns]
    own_ok = F.col("reason").isNull()
    if on_invalid == "reject_row":
        return checked.select("envelope_id", "received_at", *RECORD_FIELDS, *extra, own_ok.alias("stored"),
                              F.col("reason").alias("lost_reason"))
    block = F.floor(F.col("position") / F.lit(BLOCK_SIZE))
    verdict = checked.groupBy("envelope_id").agg(
        F.max(F.col("reason").isin(*VALIDATION_REASONS)).alias("_batch_bad"),
        F.min(F.when(F.col("reason").isin(*COERCION_REASONS), block)).alias("_cut_block"))
    joined = checked.join(verdict, "envelope_id")
    cut = F.col("_cut_block").isNotNull() & (block >= F.col("_cut_block"))
    batch_bad = F.coalesce(F.col("_batch_bad"), F.lit(False))
    stored = own_ok & ~batch_bad & ~cut
    lost = (F.when(~own_ok, F.col("reason"))
            .when(batch_bad, "batch_rejected")
            .when(cut, "chunk_lost"))
    return joined.select("envelope_id", "received_at", *RECORD_FIELDS, *extra, stored.alias("stored"),
                         lost.alias("lost_reason"))


TRIP_FIELDS = ["region", "origin_lon", "origin_lat", "destination_lon", "destination_lat", "datetime",
               "datasource"]


def stored_trip_rows(records: DataFrame, id_start: int) -> DataFrame:
    """The stored ones of staged records as trip rows, with new ids from ``id_start`` up."""
    return dense_ids(records.where(F.col("stored")), id_start).select(
        "id", *TRIP_FIELDS, F.col("received_at").alias("ingested_at"),
        F.col("envelope_id").alias("source_id"), F.col("position").cast("bigint").alias("source_pos"))

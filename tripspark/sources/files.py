"""Deliveries saved as JSON files and raw trip CSV files.

Saved deliveries are multi-line JSON documents, one delivery per file, with
the queue's camel-case record fields.  They are renamed to the snake-case
record layout of the ``trip_envelopes`` table so that one ingestion path
serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark import schema


def _as_envelopes(saved: DataFrame) -> DataFrame:
    """Saved deliveries in the layout of ``trip_envelopes``; ``records`` is null if a file isn't one."""
    def to_record(r):
        return F.struct(
            r["messageId"].alias("message_id"),
            r["receiptHandle"].alias("receipt_handle"),
            r["body"].alias("body"),
            F.struct(
                r["attributes"]["ApproximateReceiveCount"].alias("approximate_receive_count"),
                r["attributes"]["SentTimestamp"].alias("sent_timestamp"),
                r["attributes"]["SenderId"].alias("sender_id"),
                r["attributes"]["ApproximateFirstReceiveTimestamp"].alias(
                    "approximate_first_receive_timestamp"),
            ).alias("attributes"),
            r["md5OfBody"].alias("md5_of_body"),
            r["eventSource"].alias("event_source"),
            r["eventSourceARN"].alias("event_source_arn"),
            r["awsRegion"].alias("aws_region"),
        )

    return saved.select(
        F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("envelope_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.transform("Records", to_record).alias("records"),
    )


def read_saved_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<envelope_id>.json`` files into the envelope layout.

    ``envelope_id`` is the file name without its extension and
    ``received_at`` the file's modification time.  A file that isn't JSON or
    has no list of records raises an error that names it.
    """
    found = _as_envelopes(spark.read.schema(schema.SAVED_ENVELOPE).option("multiLine", True).json(path))
    unreadable = F.raise_error(F.concat(F.lit("not a saved delivery: "), "envelope_id", F.lit(".json")))
    return found.withColumn("records", F.coalesce("records", unreadable.cast(found.schema["records"].dataType)))


def stream_saved_envelopes(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The same files as a stream, each once, as they arrive in ``folder``.
    A file that can't be read as a delivery has null ``records``; it doesn't
    stop the stream.  An empty file gives no row at all.  Writers should move finished files into the folder."""
    reader = spark.readStream.schema(schema.SAVED_ENVELOPE).option("multiLine", True).option("pathGlobFilter", "*.json")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _as_envelopes(reader.json(folder))


def read_trip_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the trip CSV files in ``path``: ``file_name``, ``line_no``
    (from 1), the ``line`` itself, the five fields as text, and whether it is
    ``well_formed`` (has five fields).  An empty field is null, a quoted empty
    one an empty string.

    Large files are read in splits by many tasks.  A line's number is its place
    in its split plus the lines of the file's earlier splits, which are counted
    first: one row per split."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), "_metadata.file_name", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"))
    splits = lines.groupBy("_file", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("_file", "_split", (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    fields = F.from_csv("line", ", ".join(f"{name} string" for name in [*schema.CSV_FIELDS, "_malformed"]),
                        {"columnNameOfCorruptRecord": "_malformed", "escape": '"', "nullValue": "\0"})
    return (lines.join(splits, ["_file", "_split"])
            .select("file_name", (F.col("_at") + F.col("_offset")).alias("line_no"), "line", fields.alias("_f"))
            .select("file_name", "line_no", "line", (F.col("_f._malformed").isNull() & (F.col("line") != "")).alias("well_formed"),
                    *[F.col(f"_f.{name}").alias(name) for name in schema.CSV_FIELDS]))

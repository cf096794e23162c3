"""Explicit schemas for every table the jobs read or write.

Nothing is inferred: a stray file with another layout fails the read instead
of silently changing column types.
"""

from pyspark.sql import types as T

TRIP_COLUMNS = ["id", "region", "origin_lon", "origin_lat", "destination_lon",
                "destination_lat", "datetime", "datasource", "ingested_at"]

TRIPS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("origin_lon", T.DoubleType()),
    T.StructField("origin_lat", T.DoubleType()),
    T.StructField("destination_lon", T.DoubleType()),
    T.StructField("destination_lat", T.DoubleType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("datasource", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Stored trips also remember where each row came from (the delivery id or
# file name, and the position in it), so a load can be traced and replayed.
STORED_TRIPS = T.StructType(TRIPS.fields + [
    T.StructField("source_id", T.StringType()),
    T.StructField("source_pos", T.LongType()),
])

RECORD_ATTRIBUTES = T.StructType([
    T.StructField("approximate_receive_count", T.StringType()),
    T.StructField("sent_timestamp", T.StringType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("approximate_first_receive_timestamp", T.StringType()),
])

RECORD = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("receipt_handle", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attributes", RECORD_ATTRIBUTES),
    T.StructField("md5_of_body", T.StringType()),
    T.StructField("event_source", T.StringType()),
    T.StructField("event_source_arn", T.StringType()),
    T.StructField("aws_region", T.StringType()),
])

ENVELOPES = T.StructType([
    T.StructField("envelope_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("records", T.ArrayType(RECORD)),
])

# A delivery saved as a file, with the queue's camel-case field names.
SAVED_RECORD = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("receiptHandle", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("ApproximateReceiveCount", T.StringType()),
        T.StructField("SentTimestamp", T.StringType()),
        T.StructField("SenderId", T.StringType()),
        T.StructField("ApproximateFirstReceiveTimestamp", T.StringType()),
    ])),
    T.StructField("md5OfBody", T.StringType()),
    T.StructField("eventSource", T.StringType()),
    T.StructField("eventSourceARN", T.StringType()),
    T.StructField("awsRegion", T.StringType()),
])

SAVED_ENVELOPE = T.StructType([T.StructField("Records", T.ArrayType(SAVED_RECORD))])

CSV_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

# Rows of trip CSV files, every field still text.
CSV_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
] + [T.StructField(name, T.StringType()) for name in CSV_FIELDS])

BOX_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
])

REGION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("regions", T.ArrayType(T.StringType())),
])

"""Which fields each producer's messages carry, of which type and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators.ingest import REQUIRED_KEYS, with_objects
from tripspark.sources import read_envelopes


def message_fields(envelopes: DataFrame) -> DataFrame:
    """``sender_id, field, type, records, first_received, last_received`` for
    every top-level field of the delivered messages that are JSON objects.

    ``type`` is the JSON type of the value, or ``missing`` for a required field
    that a message lacks.  A redelivered message counts each time."""
    records = with_objects(envelopes.select("received_at", F.explode("records").alias("r")).select(
        "received_at", F.col("r.attributes.sender_id").alias("sender_id"), F.col("r.body").alias("body")))
    fields = records.where(F.col("_v").isNotNull()).select(
        "received_at", "sender_id", F.try_variant_get("_v", "$", "map<string,variant>").alias("values"))
    required = F.array(*map(F.lit, REQUIRED_KEYS))
    fields = fields.select("*", F.explode(F.array_union(F.map_keys("values"), required)).alias("field"))
    kind = F.schema_of_variant(F.try_element_at("values", F.col("field")))
    named = (F.when(kind.isNull(), "missing").when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
             .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))
    return (fields.groupBy("sender_id", "field", named.alias("type"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


def track_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of all delivered messages, to notice a changed format early."""
    return message_fields(read_envelopes(spark, data_dir))

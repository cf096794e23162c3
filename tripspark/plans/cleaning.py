"""A clean copy of the trips table: one spelling per label, each trip once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark import schema
from tripspark.plans.reports import CONTENT_COLUMNS, normalized_label
from tripspark.session import new_run_dir
from tripspark.sources import read_trips

#: Spellings that a join may copy to every executor; more are shuffled.
FEW_LABELS = 200_000


def _spellings(labels: DataFrame, column: str) -> DataFrame:
    """``column, spelling``: for each label the variant that most trips carry,
    on ties the least.  Variants differ in case, blanks around them or Unicode form."""
    counts = (labels.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("trips").alias("trips"))
              .withColumn("form", normalized_label(column)))
    usual = Window.partitionBy("form").orderBy(F.desc("trips"), column).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(column, F.first(column).over(usual).alias("spelling"))


def clean_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Trips with the usual spelling of ``region`` and ``datasource``, those of
    equal content merged into the one with the least id; ``copies`` says how many
    there were.  Counts of labels are staged in new folders below ``folder``."""
    spark = trips.sparkSession
    trips.groupBy("region", "datasource").agg(F.count(F.lit(1)).alias("trips")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    for column in ("region", "datasource"):
        _spellings(labels, column).write.parquet(f"{folder}/{column}")
        spelled = spark.read.parquet(f"{folder}/{column}")
        few = spelled.count() <= FEW_LABELS
        trips = (trips.join(F.broadcast(spelled) if few else spelled, column, "left")
                 .withColumn(column, F.col("spelling")).drop("spelling"))
    return (trips.groupBy(*CONTENT_COLUMNS)
            .agg(F.min("id").alias("id"), F.min_by("ingested_at", "id").alias("ingested_at"), F.count(F.lit(1)).alias("copies"))
            .select(*schema.TRIP_COLUMNS, "copies"))


def clean_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean copy of the stored trips to a new folder of the store, and read it back."""
    folder = new_run_dir(spark, "clean_trips")
    clean_trips(read_trips(spark, data_dir), folder).write.parquet(f"{folder}/trips")
    return spark.read.parquet(f"{folder}/trips")


def _spelling_sql(column: str) -> str:
    form = f"lower(trim(nfc_normalize({column}), E' \\t\\n\\r\u00a0\u3000'))"
    return f"""SELECT {column}, first_value({column}) OVER (PARTITION BY {form} ORDER BY count(*) DESC, {column}) AS spelling
  FROM trips WHERE {column} IS NOT NULL GROUP BY {column}"""


CLEAN_TRIPS_TABLE_SQL = f"""
WITH regions AS ({_spelling_sql("region")}),
datasources AS ({_spelling_sql("datasource")})
SELECT min(id) AS id, r.spelling AS region, origin_lon, origin_lat, destination_lon, destination_lat, datetime,
       d.spelling AS datasource, arg_min(ingested_at, id) AS ingested_at, count(*) AS copies
FROM trips LEFT JOIN regions r USING (region) LEFT JOIN datasources d USING (datasource)
GROUP BY r.spelling, origin_lon, origin_lat, destination_lon, destination_lat, datetime, d.spelling
"""

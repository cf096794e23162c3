"""Parquet tables, each read with its explicit schema.

A data folder holds one ``<name>.parquet`` file or directory per table.
Reading through an explicit schema keeps column pruning and filter pushdown
intact: a query that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripspark import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, struct: StructType) -> DataFrame:
    return spark.read.schema(struct).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips table (``trips``)."""
    return read_table(spark, data_dir, "trips", schema.TRIPS)


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue deliveries as received (``trip_envelopes``)."""
    return read_table(spark, data_dir, "trip_envelopes", schema.ENVELOPES)


def read_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of trip CSV files with every field still text (``sample_trips``)."""
    return read_table(spark, data_dir, "sample_trips", schema.CSV_ROWS)


def read_box_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_requests", schema.BOX_REQUESTS)


def read_region_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_requests", schema.REGION_REQUESTS)

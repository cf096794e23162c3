"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared store and read
    back: later uses read the files instead of computing the rows again, and
    a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

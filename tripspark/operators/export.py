"""Render a small, ordered result as one JSON document and write it out.

The document is ``{"data": [...]}`` with one object per row, as a web
endpoint would return it.  Only bounded results (a top-k, one row per
week) are rendered; the rows are numbered by the requested order and
gathered into one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def json_document(rows: DataFrame, order: list[Column], fields: list[Column]) -> DataFrame:
    """One row with column ``response`` holding the JSON document."""
    numbered = rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("_rn"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("_json"))
    gathered = numbered.agg(F.sort_array(F.collect_list(F.struct("_rn", "_json"))).alias("_rows"))
    return gathered.select(F.concat(
        F.lit('{"data": ['),
        F.coalesce(F.array_join(F.transform("_rows", lambda r: r["_json"]), ", "), F.lit("")),
        F.lit("]}")).alias("response"))


def write_document(spark: SparkSession, document: DataFrame, folder: str) -> DataFrame:
    """Write the document as text into a new ``folder`` and read it back."""
    document.coalesce(1).write.mode("errorifexists").text(folder)
    return spark.read.text(folder).select(F.col("value").alias("response"))

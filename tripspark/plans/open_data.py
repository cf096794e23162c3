"""Trip flows for publication: no number stands for fewer than ten trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators.proximity import POINT_COLUMNS
from tripspark.session import new_run_dir
from tripspark.sources import read_trips

#: Cells per degree, finest first.
GRIDS = (100, 10, 1)
AT_LEAST = 10
CELLS = ["origin_lon_cell", "origin_lat_cell", "destination_lon_cell", "destination_lat_cell"]


def publish_flows(trips: DataFrame, folder: str, grids: tuple = GRIDS, at_least: int = AT_LEAST) -> DataFrame:
    """Write monthly flows between grid cells to ``<folder>/flows`` and read them back.

    A flow of at least ``at_least`` trips is published on the finest of the
    ``grids`` where it has that many; its trips count on no coarser grid.
    Smaller flows are withheld.  Trips with the same points and time are one
    trip, so repeated messages can't lift a flow over the limit."""
    unique = trips.dropna(subset=[*POINT_COLUMNS, "datetime"]).select(*POINT_COLUMNS, "datetime").distinct()

    def on_grid(n: int) -> list[str]:
        return [f"{c}_{n}" for c in CELLS]

    cells = [F.floor(n * F.col(p)).cast("int").alias(c) for n in grids for p, c in zip(POINT_COLUMNS, on_grid(n))]
    counts = unique.select(F.trunc("datetime", "month").alias("month"), *cells)
    counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("trips")).write.parquet(f"{folder}/counts")

    left, flows = trips.sparkSession.read.parquet(f"{folder}/counts"), []
    for n in grids:
        keys = ["month", *on_grid(n)]
        large = left.groupBy(*keys).agg(F.sum("trips").alias("trips")).where(F.col("trips") >= at_least)
        flows.append(large.select("month", F.lit(n).alias("cells_per_degree"),
                                  *(F.col(k).alias(c) for k, c in zip(on_grid(n), CELLS)), "trips"))
        left = left.join(large.select(*keys), keys, "left_anti")
    reduce(DataFrame.union, flows).write.parquet(f"{folder}/flows")
    return trips.sparkSession.read.parquet(f"{folder}/flows")


def publish_anonymous_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flows of all trips, fit for publication, in a new folder of the store."""
    return publish_flows(read_trips(spark, data_dir), new_run_dir(spark, "anonymous_flows"))


def _on_grid_sql(n: int, names: list[str] | None = None) -> str:
    cells = [f"CAST(floor({n} * {p}) AS INTEGER)" for p in POINT_COLUMNS]
    return ", ".join(f"{cell} AS {name}" for cell, name in zip(cells, names)) if names else ", ".join(cells)


def _step_sql(n: int, source: str) -> str:
    return (f"SELECT *, count(*) OVER (PARTITION BY month, {_on_grid_sql(n)}) AS n{n} FROM {source}")


PUBLISH_ANONYMOUS_FLOWS_SQL = f"""
WITH once AS (
  SELECT DISTINCT CAST(date_trunc('month', datetime) AS DATE) AS month, datetime, {", ".join(POINT_COLUMNS)}
  FROM trips WHERE origin_lon + origin_lat + destination_lon + destination_lat IS NOT NULL AND datetime IS NOT NULL),
fine AS ({_step_sql(100, "once")}),
middle AS ({_step_sql(10, "fine WHERE n100 < 10")}),
coarse AS ({_step_sql(1, "middle WHERE n10 < 10")})
SELECT month, 100 AS cells_per_degree, {_on_grid_sql(100, CELLS)}, count(*) AS trips FROM fine WHERE n100 >= 10 GROUP BY ALL
UNION ALL SELECT month, 10, {_on_grid_sql(10)}, count(*) FROM middle WHERE n10 >= 10 GROUP BY ALL
UNION ALL SELECT month, 1, {_on_grid_sql(1)}, count(*) FROM coarse WHERE n1 >= 10 GROUP BY ALL
"""

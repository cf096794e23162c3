"""Answer logged area requests in bulk: boxes and region lists.

Both request logs grow with the data, so neither side is broadcast.

Each distinct box is assigned one grid level, the finest at which it spans at
most three wide cells per axis, and is exploded to the (at most sixteen) wide
cells it touches; levels grow by a factor of four.  Trips go to the wide cells
of both their ends at every level in use.  Trips and boxes that share a cell
meet in one task, which counts the trips per week and pair of narrow cells
before it compares them with the boxes (``operators.box_counts``).  A crowded
cell is dealt to several tasks.  Identical boxes are answered once and fanned
back out to their requests.

Region lists are answered from per-(region, week) counts, so trips are
aggregated before they meet the requests.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.operators.box import box_status, ordered_bounds
from tripspark.operators.box_counts import BOUNDS, weekly_counts
from tripspark.operators.weekly import with_week
from tripspark.sources import read_box_requests, read_region_requests, read_trips

# Grid levels for the box join: level l has cells of BASE_CELL_DEG * RATIO**l
# degrees, from an eighth of a degree up to 256 degrees.
BASE_CELL_DEG = 0.125
RATIO = 4
LEVELS = 7
# A box gets the finest level at which it spans at most this many cells.
SPAN_CELLS = 3
# Trips are counted in cells that cut a wide one's sides into this many parts.
PARTS = 8
# Trips that one task compares with the boxes of a cell, about.
PLACE_ROWS = 500_000
ENDS = ["origin_lon", "origin_lat", "destination_lon", "destination_lat"]
COUNTS = "min_lon double, min_lat double, max_lon double, max_lat double, week_start timestamp_ntz, trips bigint"


def validate_box_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged box request with its bounds ordered and a status:
    null_bound, too_wide, pole, swapped or ok."""
    req = read_box_requests(spark, data_dir)
    return req.select("request_id",
                      box_status("min_lon", "min_lat", "max_lon", "max_lat").alias("status"),
                      *ordered_bounds("min_lon", "min_lat", "max_lon", "max_lat"))


VALIDATE_BOX_REQUESTS_SQL = """
SELECT request_id,
  CASE WHEN min_lon IS NULL OR min_lat IS NULL OR max_lon IS NULL OR max_lat IS NULL THEN 'null_bound'
       WHEN greatest(min_lon, max_lon) - least(min_lon, max_lon) >= 180 THEN 'too_wide'
       WHEN abs(min_lat) = 90 OR abs(max_lat) = 90 THEN 'pole'
       WHEN min_lon > max_lon OR min_lat > max_lat THEN 'swapped'
       ELSE 'ok' END AS status,
  CASE WHEN min_lon IS NULL OR min_lat IS NULL OR max_lon IS NULL OR max_lat IS NULL THEN NULL
       ELSE least(min_lon, max_lon) END AS min_lon,
  CASE WHEN min_lon IS NULL OR min_lat IS NULL OR max_lon IS NULL OR max_lat IS NULL THEN NULL
       ELSE least(min_lat, max_lat) END AS min_lat,
  CASE WHEN min_lon IS NULL OR min_lat IS NULL OR max_lon IS NULL OR max_lat IS NULL THEN NULL
       ELSE greatest(min_lon, max_lon) END AS max_lon,
  CASE WHEN min_lon IS NULL OR min_lat IS NULL OR max_lon IS NULL OR max_lat IS NULL THEN NULL
       ELSE greatest(min_lat, max_lat) END AS max_lat
FROM box_requests
"""


def _box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box to the grid cells it touches at its own level.

    The latitude range is widened to the poleward bulge of the
    great-circle edges, so every point the exact test accepts lies in one
    of the cells."""
    half = F.radians((F.col("max_lon") - F.col("min_lon")) / 2)
    lat_lo = F.least(F.col("min_lat"), F.degrees(F.atan(F.tan(F.radians("min_lat")) / F.cos(half))))
    lat_hi = F.greatest(F.col("max_lat"), F.degrees(F.atan(F.tan(F.radians("max_lat")) / F.cos(half))))
    span = F.greatest(F.col("max_lon") - F.col("min_lon"), lat_hi - lat_lo)
    level = F.least(F.lit(LEVELS - 1), F.greatest(F.lit(0), F.ceil(
        F.log(float(RATIO), span / F.lit(SPAN_CELLS * BASE_CELL_DEG))).cast("int")))
    sized = boxes.select("*", level.alias("level"), lat_lo.alias("_lat_lo"), lat_hi.alias("_lat_hi"))
    size = F.lit(BASE_CELL_DEG) * F.pow(F.lit(float(RATIO)), F.col("level"))
    cells = sized.select("*", F.floor(F.col("min_lon") / size).alias("x_lo"), F.floor(F.col("max_lon") / size).alias("x_hi"),
                         F.floor(F.col("_lat_lo") / size).alias("y_lo"), F.floor(F.col("_lat_hi") / size).alias("y_hi"))
    cells = cells.select("*", F.explode(F.sequence("x_lo", "x_hi")).alias("cx"))
    return cells.select("*", F.explode(F.sequence("y_lo", "y_hi")).alias("cy")).drop("_lat_lo", "_lat_hi")


CELL = ["level", "cx", "cy"]


def _trips_by_cell(trips: DataFrame, levels: list[int]) -> DataFrame:
    """One row per trip, grid level and wide cell that holds an end of it;
    ``by_origin`` if that is the origin's.  ``route`` is a hash of both ends'
    narrow cells and the week."""
    side = F.lit(BASE_CELL_DEG) * F.pow(F.lit(float(RATIO)), F.col("level"))
    trips = trips.select("*", F.explode(F.array(*[F.lit(lv) for lv in levels])).alias("level"))
    cell = lambda end, axis: F.floor(F.when(F.col(f"{end}_lon").isNotNull() & F.col(f"{end}_lat").isNotNull(), F.col(f"{end}_{axis}")) / side)
    narrow = [F.floor(F.col(c) / (side / PARTS)) for c in ENDS]
    placed = trips.select("*", F.xxhash64("week_start", *narrow).alias("route"), cell("origin", "lon").alias("ox"), cell("origin", "lat").alias("oy"),
                          cell("destination", "lon").alias("dx"), cell("destination", "lat").alias("dy"))
    apart = ~(F.col("ox").eqNullSafe(F.col("dx")) & F.col("oy").eqNullSafe(F.col("dy")))
    here = lambda origin, destination: F.when(F.col("by_origin"), F.col(origin)).otherwise(F.col(destination))
    return (placed.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_origin")).where(F.col("by_origin") | apart)
            .select("level", here("ox", "dx").alias("cx"), here("oy", "dy").alias("cy"), "by_origin", "week_start", *ENDS, "route")
            .where("cx is not null"))


def _count_place(trips: pa.Table, boxes: pa.Table) -> pa.Table:
    level = boxes.column("level")[0].as_py() if boxes.num_rows else 0
    return weekly_counts(trips, boxes, BASE_CELL_DEG * RATIO ** level / PARTS, PARTS)


def weekly_trips_by_box(trips: DataFrame, boxes: DataFrame, place_rows: int = PLACE_ROWS) -> DataFrame:
    """``min_lon .. max_lat, week_start, trips`` for each of the distinct ``boxes``
    and each week with trips that start or end in it.  Trips have a ``week_start``."""
    cells = _box_cells(boxes)
    # The grid levels in use: at most LEVELS values, so collecting them is bounded.
    levels = sorted(r["level"] for r in cells.select("level").distinct().collect())
    if not levels:
        return trips.sparkSession.createDataFrame([], COUNTS)
    rows = _trips_by_cell(trips.select("week_start", *ENDS), levels)
    # Cells with many trips are dealt to several tasks; there is at most one such cell per place_rows trips.
    crowded = F.broadcast(rows.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / place_rows).alias("slices")).where("slices > 1"))
    slices = F.coalesce("slices", F.lit(1))
    rows = rows.join(crowded, CELL, "left").withColumn("slice", F.pmod("route", slices)).drop("route", "slices")
    cells = (cells.join(crowded, CELL, "left")
             .select(*CELL, *BOUNDS, "x_lo", "x_hi", "y_lo", "y_hi", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice")))
    counts = rows.groupBy(*CELL, "slice").cogroup(cells.groupBy(*CELL, "slice")).applyInArrow(_count_place, COUNTS)
    return counts.groupBy(*BOUNDS, "week_start").agg(F.sum("trips").alias("trips"))


def answer_box_requests(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Weekly counts of trips starting or ending in each answerable box
    request; the ``limit`` newest weeks per request."""
    checked = validate_box_requests(spark, data_dir)
    good = checked.where(F.col("status").isin("ok", "swapped"))
    per_box = weekly_trips_by_box(with_week(read_trips(spark, data_dir)), good.select(*BOUNDS).distinct())
    newest = Window.partitionBy(*BOUNDS).orderBy(F.col("week_start").desc())
    per_box = per_box.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= limit)
    return good.join(per_box, BOUNDS).select("request_id", "week_start", "trips")


def _box_sql_cols(lon: str, lat: str) -> str:
    mid, half = "(b.min_lon + b.max_lon) / 2", "(b.max_lon - b.min_lon) / 2"
    k = f"cos(radians({lon} - {mid})) / cos(radians({half}))"
    return (f"coalesce({lon} BETWEEN b.min_lon AND b.max_lon AND {k} * tan(radians(b.min_lat)) <= tan(radians({lat}))"
            f" AND tan(radians({lat})) <= {k} * tan(radians(b.max_lat)), false)")


ANSWER_BOX_REQUESTS_SQL = f"""
WITH b AS ({VALIDATE_BOX_REQUESTS_SQL}),
good AS (SELECT * FROM b WHERE status IN ('ok', 'swapped')),
hits AS (
  SELECT b.request_id, CAST(date_trunc('week', t.datetime) AS TIMESTAMP) AS week_start, count(*) AS trips
  FROM good b JOIN trips t
    ON {_box_sql_cols('t.origin_lon', 't.origin_lat')} OR {_box_sql_cols('t.destination_lon', 't.destination_lat')}
  WHERE t.datetime IS NOT NULL
  GROUP BY ALL)
SELECT request_id, week_start, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY week_start DESC) AS rn FROM hits)
WHERE rn <= 100
"""


def box_request_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answerable box request, the grid level the bulk box join
    gives it, that level's cell size in degrees and the number of cells the
    box is exploded to; requests that fan out widely stand out."""
    good = validate_box_requests(spark, data_dir).where(F.col("status").isin("ok", "swapped"))
    cells = _box_cells(good)
    return cells.groupBy("request_id", "level").agg(F.count(F.lit(1)).alias("cells")).select(
        "request_id", "level",
        (F.lit(BASE_CELL_DEG) * F.pow(F.lit(float(RATIO)), F.col("level"))).alias("cell_deg"), "cells")


def _request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, region) for each distinct non-null name of each request."""
    req = read_region_requests(spark, data_dir)
    names = F.array_distinct(F.filter(F.coalesce("regions", F.array()), lambda x: x.isNotNull()))
    return req.select("request_id", F.explode(names).alias("region"))


def answer_region_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trip counts pooled over each logged request's regions."""
    weekly = (with_week(read_trips(spark, data_dir)).where(F.col("region").isNotNull())
              .groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("n")))
    return (_request_names(spark, data_dir).join(weekly, "region")
            .groupBy("request_id", "week_start").agg(F.sum("n").alias("trips")))


ANSWER_REGION_REQUESTS_SQL = """
WITH names AS (
  SELECT DISTINCT request_id, unnest(regions) AS region FROM region_requests)
SELECT n.request_id, CAST(date_trunc('week', t.datetime) AS TIMESTAMP) AS week_start, count(*) AS trips
FROM names n JOIN trips t ON t.region = n.region
WHERE t.datetime IS NOT NULL AND n.region IS NOT NULL
GROUP BY ALL
"""


def unknown_requested_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested region names that no stored trip carries, with the number
    of requests asking for each."""
    known = read_trips(spark, data_dir).select("region").where(F.col("region").isNotNull()).distinct()
    return (_request_names(spark, data_dir).join(known, "region", "left_anti")
            .groupBy("region").agg(F.count(F.lit(1)).alias("requests")))


UNKNOWN_REQUESTED_REGIONS_SQL = """
WITH names AS (SELECT DISTINCT request_id, unnest(regions) AS region FROM region_requests)
SELECT region, count(*) AS requests FROM names
WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM trips WHERE region IS NOT NULL)
GROUP BY region
"""

"""Trips on the map: flows between regions, and counts per web-map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.plans.cleaning import CLEAN_TRIPS_TABLE_SQL, clean_trips_table
from tripspark.sources import read_trips

POINTS = ["origin_lon", "origin_lat", "destination_lon", "destination_lat"]
#: A label without a visible character.
BLANK = r"(?U)^[\s\x1c-\x1f]*$"
DEEPEST_ZOOM = 14


def flows_between_regions(trips: DataFrame) -> DataFrame:
    """``from_region, to_region, trips``.  The map is cut into cells of a tenth
    of a degree; a cell belongs to the region that most trips starting in it
    name (on ties the least name), or to none (null).  Trips are counted by pair
    of cells first, so only those counts meet the cells' regions."""
    cells = trips.dropna(subset=POINTS).select("region", *(F.floor(F.col(c) * 10).alias(c) for c in POINTS))
    named = (cells.where(F.col("region").isNotNull() & ~F.regexp_like("region", F.lit(BLANK)))
             .groupBy("origin_lon", "origin_lat", "region").agg(F.count(F.lit(1)).alias("trips")))
    most = Window.partitionBy("origin_lon", "origin_lat").orderBy(F.desc("trips"), "region")
    owners = named.withColumn("place", F.row_number().over(most)).where("place = 1")
    flows = cells.groupBy(*POINTS).agg(F.count(F.lit(1)).alias("trips"))
    for end, name in (("origin", "from_region"), ("destination", "to_region")):
        at = [f"{end}_lon", f"{end}_lat"]
        flows = flows.join(owners.select(F.col("origin_lon").alias(at[0]), F.col("origin_lat").alias(at[1]),
                                         F.col("region").alias(name)), at, "left")
    return flows.groupBy("from_region", "to_region").agg(F.sum("trips").alias("trips"))


def trips_between_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips within each region and from it to every other, each trip counted once."""
    return flows_between_regions(clean_trips_table(spark, data_dir))


TRIPS_BETWEEN_REGIONS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_TABLE_SQL}),
cells AS (
  SELECT region, floor(10 * origin_lon) AS ox, floor(10 * origin_lat) AS oy,
         floor(10 * destination_lon) AS dx, floor(10 * destination_lat) AS dy
  FROM clean WHERE origin_lon + origin_lat + destination_lon + destination_lat IS NOT NULL),
owners AS (
  SELECT ox AS x, oy AS y, region FROM cells WHERE trim(region, E' \\t\\n\\r') <> '' GROUP BY ox, oy, region
  QUALIFY row_number() OVER (PARTITION BY ox, oy ORDER BY count(*) DESC, region) = 1)
SELECT o.region AS from_region, d.region AS to_region, count(*) AS trips
FROM cells LEFT JOIN owners o ON o.x = ox AND o.y = oy LEFT JOIN owners d ON d.x = dx AND d.y = dy
GROUP BY ALL
"""


def map_tiles(trips: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """``zoom, x, y, starts, ends`` for every tile of the usual square web map
    that holds an end of a trip, from zoom 0 to ``deepest``.  Points beyond the
    map's edge (about 85 degrees north and south) and incomplete ones are left out.

    Trips are counted at the deepest zoom only. Each tile's count is then added to
    the tiles above it, whose numbers are its own without their last bits."""
    ends = F.array(*(F.struct(F.col(f"{end}_lon").alias("lon"), F.col(f"{end}_lat").alias("lat"), F.lit(end == "origin").alias("start"))
                     for end in ("origin", "destination")))
    across = F.when(F.col("lon") == 180, 0.0).otherwise((F.col("lon") + 180) / 360)
    down = (1 - F.asinh(F.tan(F.radians("lat"))) / F.pi()) / 2
    inside = lambda c: (F.col(c) >= 0) & (F.col(c) < 1)
    tile = lambda c: F.floor(F.col(c) * (1 << deepest)).cast("int").alias(c)
    starts = F.count_if("start").alias("starts")
    counts = (trips.select(F.inline(ends)).select(across.alias("x"), down.alias("y"), "start")
              .where(inside("x") & inside("y")).select(tile("x"), tile("y"), "start")
              .groupBy("x", "y").agg(starts, F.count_if(~F.col("start")).alias("ends")))
    return (counts.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
            .groupBy("zoom", *(F.expr(f"shiftright({c}, {deepest} - zoom)").alias(c) for c in "xy"))
            .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))


def trip_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip starts and ends per web-map tile at zooms 0 to 14."""
    return map_tiles(read_trips(spark, data_dir))


TRIP_MAP_TILES_SQL = """
WITH points AS (
  SELECT origin_lon AS lon, origin_lat AS lat, 1 AS starts, 0 AS ends FROM trips
  UNION ALL SELECT destination_lon, destination_lat, 0, 1 FROM trips),
tiles AS (
  SELECT CAST(zoom AS INTEGER) AS zoom, floor(2 ** zoom * ((CASE WHEN lon = 180 THEN -180 ELSE lon END) + 180) / 360) AS x,
         floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS y, starts, ends
  FROM points, range(15) AS zooms(zoom) WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT zoom, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, sum(starts)::BIGINT AS starts, sum(ends)::BIGINT AS ends
FROM tiles WHERE x >= 0 AND x < 2 ** zoom AND y >= 0 AND y < 2 ** zoom GROUP BY ALL
"""

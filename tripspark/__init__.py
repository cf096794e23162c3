"""Trip analytics on Spark.

Geolocated trip messages arrive from a queue as JSON, are checked and stored
as a Parquet trips table, and are then queried: which trips start and end
near each other, how many trips a bounding box or a set of regions sees each
week, which data source reported last in the busiest regions, and where a
given data source appears.

Subpackages:

- ``functions``: column expressions (geodesy, time keys, message checks).
- ``operators``: DataFrame-to-DataFrame building blocks (proximity join,
  box filter, weekly counts, envelope ingestion, connected components).
- ``sources``: readers with explicit schemas for every stored table.
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of ingestion and reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

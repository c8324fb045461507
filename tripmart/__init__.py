"""tripmart: origin/destination trip data turned into a star schema, on Spark.

Landing CSV rows are staged as text, parsed (WKT points, wall-clock datetimes),
validated, fingerprinted with MD5 and deduplicated, then loaded into a star
schema of region, datasource and date dimensions around a trip fact table.
Every step is a DataFrame transformation, so Catalyst and AQE plan the work.

Subpackages:

- ``functions``: column expressions (null tokens, points, datetimes, hashes).
- ``operators``: DataFrame-to-DataFrame steps (acceptance, dimensions, ids,
  integrity checks, approximate summaries, clustering).
- ``sources``: readers and writers (landing files, zones, extracts, JDBC).
- ``plans``: the jobs and the named queries built from the pieces above.
- ``streaming``: Structured Streaming versions of ingest and load.
"""

__version__ = "0.1.0"

"""Jobs and named queries.

Each named query is a function of ``(spark, folder)`` that reads the tables
in ``folder`` and returns a DataFrame. Queries that write zones or mart
tables write them under a fresh folder below the session's checkpoint root
and return what they read back. Where a query's result can be stated in SQL,
the module beside it holds DuckDB SQL for it (constants ending in ``_SQL``),
which the tests compare with the Spark result.
"""

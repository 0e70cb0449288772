"""martkit: reporting tables from operational data, built on Spark DataFrames.

The library turns a rental fleet's status log, sales ledger, user change feed
and staff list into reporting tables: time-in-status utilization, month over
month growth, exponential smoothing, type 2 user history, profiling, quality
checks with quarantine, and bronze/silver/gold layering, with Parquet and JDBC
sources and sinks.

Subpackages:

* ``functions``  Column-level helpers (durations, UTC dates, text rules).
* ``operators``  DataFrame -> DataFrame transforms (the reusable building blocks).
* ``sources``    Table loading and writing: Parquet layouts and JDBC.
* ``plans``      End-to-end jobs over the stored tables.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

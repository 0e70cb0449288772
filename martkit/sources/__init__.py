"""Sources and sinks: stored tables, Parquet layouts and JDBC."""

from martkit.sources import files, tables

__all__ = ["files", "tables"]

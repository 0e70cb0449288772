"""Loading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are fixed here so that every job reads the same types whatever the
files say, and so that streams (which need a schema up front) can share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "vehicle_histories": (
        "history_id bigint, vehicle_id bigint, status string, start_time timestamp, "
        "end_time timestamp, created_at timestamp"
    ),
    "vehicles": "vehicle_id bigint, vehicle_name string, license_plate_number string, location_id bigint",
    "locations": "location_id bigint, location_name string",
    "sale_records": "sale_id bigint, sale_date date, revenue decimal(12,2), channel string, store_code string",
    "user_feed": (
        "user_id string, created_at string, updated_at string, user_status string, "
        "deleted_at string, landed_at timestamp"
    ),
    "user_history": (
        "id string, user_id string, created_at string, updated_at string, user_status string, "
        "deleted_at string, current_flag string, effective_date timestamp, expired_date timestamp"
    ),
    "history_corrections": (
        "correction_id bigint, history_id bigint, action string, vehicle_id bigint, status string, "
        "start_time timestamp, end_time timestamp, corrected_at timestamp"
    ),
    "user_changes": (
        "change_seq bigint, user_id string, operation string, changed_columns array<string>, "
        "user_status string, location_id bigint, changed_at timestamp, landed_at timestamp"
    ),
    "employees": "employee_id bigint, name string, job_title string, department string, salary bigint",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (columns in stored order)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def load_many(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, tables_dir, n) for n in names]

"""The staff cleaning job's individual steps, each as a query over the staff table or vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import cleaning as C
from martkit.session import scratch_path
from martkit.sources import files
from martkit.sources.tables import SCHEMAS, load

DEFAULT_DEPARTMENT = "Engineering"


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "employees")


def _norm_sql(c: str) -> str:
    return f"replace(lower({c}), ' ', '_') AS {c}"


PROJECT_RENAME_SQL = "SELECT vehicle_id AS id, vehicle_name AS name, license_plate_number AS plate FROM vehicles"


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with columns selected, renamed and the location dropped, in one projection."""
    v = load(spark, tables_dir, "vehicles")
    return v.select(F.col("vehicle_id").alias("id"), F.col("vehicle_name").alias("name"),
                    F.col("license_plate_number").alias("plate"))


DERIVE_COLUMN_SQL = "SELECT *, salary * 2 AS new_salary FROM employees"


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with ``new_salary`` = salary x 2 (NULL stays NULL)."""
    staff = _staff(spark, tables_dir)
    return staff.withColumn("new_salary", F.try_multiply(F.col("salary"), F.lit(2).cast("long")))


FILTER_EQUALS_SQL = f"SELECT * FROM employees WHERE department = '{DEFAULT_DEPARTMENT}'"


def filter_equals(spark: SparkSession, tables_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Staff of one department, matched exactly as stored (case and spaces count)."""
    return C.filter_equals(_staff(spark, tables_dir), "department", department)


NORMALIZE_COLUMN_NAMES_SQL = "SELECT * FROM employees"


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with column names lower-cased and spaces turned into ``_``."""
    return C.normalize_column_names(_staff(spark, tables_dir))


SELECT_BY_TYPE_SQL = "SELECT name, job_title, department FROM employees"


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The string-typed columns of the staff table, chosen from its schema."""
    staff = _staff(spark, tables_dir)
    return staff.select(*C.string_columns(staff))


NORMALIZE_STRING_VALUES_SQL = (
    f"SELECT employee_id, {_norm_sql('name')}, {_norm_sql('job_title')}, {_norm_sql('department')}, salary "
    "FROM employees"
)


def normalize_string_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with every string value lower-cased and each space turned into ``_``."""
    return C.normalize_string_values(_staff(spark, tables_dir))


COLUMN_MEAN_SQL = "SELECT avg(salary) AS mean_salary FROM employees"


def column_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of the non-NULL salaries."""
    return C.column_mean(_staff(spark, tables_dir), "salary").withColumnRenamed("_mean", "mean_salary")


FLAG_ABOVE_MEAN_SQL = """
WITH m AS (SELECT avg(salary) AS mean FROM employees)
SELECT employee_id, CAST(CASE WHEN salary > m.mean THEN 1 ELSE 0 END AS INTEGER) AS gt_mean_salary
FROM employees, m
"""


def flag_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for staff paid strictly above the mean salary, else 0."""
    flagged = C.flag_above_mean(_staff(spark, tables_dir), "salary", "gt_mean_salary")
    return flagged.select("employee_id", "gt_mean_salary")


WRITE_IF_ABSENT_SQL = "SELECT * FROM employees"


def write_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the staff table once; a second write-once with other rows leaves it unchanged."""
    path = scratch_path(spark, "staff-once")
    staff = _staff(spark, tables_dir)
    files.write_if_absent(staff, path)
    files.write_if_absent(staff.where(F.col("salary") > F.lit(100_000)), path)
    return spark.read.schema(SCHEMAS["employees"]).parquet(path)

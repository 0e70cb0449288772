"""Staff jobs: the cleaning job, filters and profiles of the staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.cleaning import (
    filter_equals,
    filter_greater,
    flag_above_mean,
    mark_above_mean as mark_above,
    normalize_column_names,
    normalize_string_values,
)
from martkit.operators.profiling import describe_numeric as describe, null_counts as count_nulls
from martkit.sources.tables import load

STAFF_COLUMNS = ["employee_id", "name", "job_title", "department", "salary"]
DEFAULT_TITLE = "data_scientist"
DEFAULT_THRESHOLD = 150_000


def _norm_sql(c: str) -> str:
    return f"replace(lower({c}), ' ', '_') AS {c}"


def clean_staff(staff: DataFrame) -> DataFrame:
    """Normalized names and string values, doubled salary and the above-mean flag."""
    cleaned = normalize_string_values(normalize_column_names(staff))
    cleaned = cleaned.withColumn("new_salary", F.try_multiply(F.col("salary"), F.lit(2).cast("long")))
    return flag_above_mean(cleaned, "salary", "gt_mean_salary")


EMPLOYEE_CLEANING_SQL = f"""
WITH m AS (SELECT avg(salary) AS mean FROM employees)
SELECT employee_id, {_norm_sql('name')}, {_norm_sql('job_title')}, {_norm_sql('department')}, salary,
  salary * 2 AS new_salary,
  CAST(CASE WHEN salary > m.mean THEN 1 ELSE 0 END AS INTEGER) AS gt_mean_salary
FROM employees, m
"""


def employee_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff cleaning job over the whole staff table."""
    return clean_staff(load(spark, tables_dir, "employees"))


JOB_TITLE_FILTER_SQL = f"""
SELECT employee_id, {_norm_sql('name')}, {_norm_sql('job_title')}, {_norm_sql('department')}, salary
FROM employees WHERE replace(lower(job_title), ' ', '_') = '{DEFAULT_TITLE}'
"""


def job_title_filter(spark: SparkSession, tables_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Staff whose normalized job title equals ``title`` exactly."""
    cleaned = normalize_string_values(normalize_column_names(load(spark, tables_dir, "employees")))
    return filter_equals(cleaned, "job_title", title)


SALARY_ABOVE_SQL = f"SELECT * FROM employees WHERE salary > {DEFAULT_THRESHOLD}"


def salary_above(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Staff paid strictly more than ``threshold`` (pushed down to the scan)."""
    return filter_greater(load(spark, tables_dir, "employees"), "salary", threshold)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM employees"
    for c in STAFF_COLUMNS
)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the staff table."""
    return count_nulls(load(spark, tables_dir, "employees"))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
    stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min,
    quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM employees"""
    for c in ("employee_id", "salary")
)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary statistics of the staff table's numeric columns."""
    return describe(load(spark, tables_dir, "employees"))


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for tables of any size."""
    return describe(load(spark, tables_dir, "employees"), approximate=True)


MARK_ABOVE_MEAN_SQL = """
WITH m AS (SELECT avg(salary) AS mean FROM employees)
SELECT employee_id, CASE WHEN salary > m.mean THEN 1.0 END AS gt_mean_salary FROM employees, m
"""


def mark_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.0 for staff paid above the mean salary, NULL otherwise."""
    staff = load(spark, tables_dir, "employees")
    return mark_above(staff, "salary", "gt_mean_salary").select("employee_id", "gt_mean_salary")

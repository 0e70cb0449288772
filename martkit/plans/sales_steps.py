"""The sales reports' individual steps, each as a query over the sales ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.time import date_year_range, month_label
from martkit.operators.cleaning import filter_greater as greater_than
from martkit.operators.smoothing import previous_id_revenue, weighted_neighbour
from martkit.session import scratch_path
from martkit.sources import files
from martkit.sources.tables import SCHEMAS, load

DEFAULT_YEAR = 2022
DEFAULT_REVENUE_THRESHOLD = 1000
PREVIEW_ROWS = 20


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "sale_records")


FILTER_YEAR_SQL = f"SELECT * FROM sale_records WHERE year(sale_date) = {DEFAULT_YEAR}"


def filter_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sales of one calendar year, as a half-open date range that reaches the scan."""
    return _sales(spark, tables_dir).where(date_year_range("sale_date", year))


FILTER_GREATER_SQL = f"SELECT * FROM sale_records WHERE revenue > {DEFAULT_REVENUE_THRESHOLD}"


def filter_greater(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_REVENUE_THRESHOLD) -> DataFrame:
    """Sales with revenue strictly above ``threshold`` (NULL revenue never passes)."""
    return greater_than(_sales(spark, tables_dir), "revenue", threshold)


YEAR_MONTH_SQL = "SELECT sale_id, sale_date, year(sale_date) AS year, month(sale_date) AS month FROM sale_records"


def year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale's calendar year and month."""
    s = _sales(spark, tables_dir)
    return s.select("sale_id", "sale_date", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))


MONTH_LABEL_SQL = (
    "SELECT sale_id, year(sale_date) || '-' || lpad(CAST(month(sale_date) AS VARCHAR), 2, '0') AS month "
    "FROM sale_records"
)


def month_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale's month as zero-padded ``yyyy-MM`` text."""
    return _sales(spark, tables_dir).select("sale_id", month_label("sale_date").alias("month"))


MONTHLY_REVENUE_SQL = """
SELECT year(sale_date) AS year, month(sale_date) AS month, sum(revenue) AS total_revenue
FROM sale_records GROUP BY 1, 2
"""


def monthly_revenue_all_years(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("revenue").alias("total_revenue")
    )


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar year and month (NULL revenue adds nothing)."""
    return monthly_revenue_all_years(_sales(spark, tables_dir))


LAG_PREVIOUS_MONTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL})
SELECT year, month, total_revenue, lag(total_revenue) OVER (ORDER BY year, month) AS prev_revenue FROM m
"""


def lag_previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with the previous listed month's revenue.

    The window has no partition key, so it runs in one task; it only ever sees
    one row per month, after the aggregation.
    """
    monthly = monthly_revenue_all_years(_sales(spark, tables_dir))
    w = Window.orderBy("year", "month")
    return monthly.select("year", "month", "total_revenue", F.lag("total_revenue").over(w).alias("prev_revenue"))


LAG_WITHIN_DAY_SQL = """
SELECT sale_id, sale_date, revenue,
  CAST(0.2 * lag(revenue) OVER (PARTITION BY sale_date ORDER BY sale_id, revenue NULLS FIRST) AS DOUBLE) AS prev_ema
FROM sale_records
"""


def lag_within_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with 0.2 times the revenue of the previous sale that day (by sale_id)."""
    return weighted_neighbour(_sales(spark, tables_dir), following=False, out="prev_ema")


LEAD_WITHIN_DAY_SQL = """
SELECT sale_id, sale_date, revenue,
  CAST(0.2 * lead(revenue) OVER (PARTITION BY sale_date ORDER BY sale_id, revenue NULLS FIRST) AS DOUBLE) AS next_ema
FROM sale_records
"""


def lead_within_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with 0.2 times the revenue of the next sale that day (by sale_id)."""
    return weighted_neighbour(_sales(spark, tables_dir), following=True, out="next_ema")


JOIN_PREVIOUS_ID_SQL = """
WITH carried AS (SELECT sale_id + 1 AS sale_id, revenue AS prev_revenue FROM sale_records)
SELECT sale_id, sale_date, revenue, prev_revenue FROM sale_records LEFT JOIN carried USING (sale_id)
"""


def join_previous_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale paired with each sale whose id is one lower (repeats multiply)."""
    return previous_id_revenue(_sales(spark, tables_dir))


ORDER_ROWS_SQL = "SELECT * FROM sale_records ORDER BY sale_date, sale_id"


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger sorted by date, then id (a range-partitioned global sort)."""
    return _sales(spark, tables_dir).orderBy("sale_date", "sale_id")


FIRST_ROWS_SQL = f"SELECT * FROM sale_records ORDER BY sale_date, sale_id LIMIT {PREVIEW_ROWS}"


def first_rows(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A preview: the first ``n`` sales by date and id (top-k per task, then merged)."""
    return _sales(spark, tables_dir).orderBy("sale_date", "sale_id").limit(n)


PARQUET_OVERWRITE_SQL = FILTER_YEAR_SQL


def parquet_overwrite(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Store the whole ledger, then replace the dataset with one year's sales; read it back."""
    path = scratch_path(spark, "sales-overwrite")
    sales = _sales(spark, tables_dir)
    files.overwrite_parquet(sales, path)
    files.overwrite_parquet(sales.where(date_year_range("sale_date", year)), path)
    return spark.read.schema(SCHEMAS["sale_records"]).parquet(path)

"""Daily forecasts from a level, yearly growth, and factors for the month and the weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_forecast(past: DataFrame, key: str, year: int) -> DataFrame:
    """(key, day, expected) for every day of ``year`` and every key in ``past``.

    ``past`` holds counts ``n`` per key and ``day``, all before the year. A key's
    level is its mean per day in the last year of ``past``. Growth and the factors
    come from all keys together, over the whole calendar with its days without
    rows. Everything here works on one row per key and day or less.
    """
    span = past.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    totals = past.groupBy("day").agg(F.sum("n").alias("n"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day")).join(totals, "day", "left")
    days = days.select("day", F.year("day").alias("year"), F.coalesce("n", F.lit(0)).alias("n"))
    relative = days.withColumn("share", F.try_divide("n", F.avg("n").over(Window.partitionBy("year"))))
    months = relative.groupBy(F.month("day").alias("month")).agg(F.avg("share").alias("of_month"))
    weekdays = relative.groupBy(F.dayofweek("day").alias("weekday")).agg(F.avg("share").alias("of_weekday"))

    means = days.groupBy("year").agg(F.avg("n").alias("mean"), F.count("*").alias("days"))
    ends = means.agg(F.min("year").alias("first"), F.max("year").alias("last"), F.min_by("mean", "year").alias("was"), F.max_by("mean", "year").alias("now"), F.max_by("days", "year").alias("days"))
    yearly = F.coalesce(F.pow(F.try_divide("now", "was"), F.try_divide(F.lit(1.0), F.col("last") - F.col("first"))), F.lit(1.0))
    ends = ends.select("last", "days", F.pow(yearly, F.lit(year) - F.col("last")).alias("growth"))
    counts = past.groupBy(key, F.year("day").alias("year")).agg(F.sum("n").alias("n"))
    levels = counts.join(F.broadcast(ends), F.col("year") <= F.col("last"))  # one row
    levels = levels.groupBy(key).agg(F.sum(F.when(F.col("year") == F.col("last"), F.col("n") / F.col("days") * F.col("growth")).otherwise(0.0)).alias("level"))

    wanted = F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    rows = levels.withColumn("day", wanted).withColumns({"month": F.month("day"), "weekday": F.dayofweek("day")})
    rows = rows.join(months, "month", "left").join(weekdays, "weekday", "left")
    one = F.lit(1.0)  # for months and weekdays that the past lacks
    return rows.select(key, "day", (F.col("level") * F.coalesce("of_month", one) * F.coalesce("of_weekday", one)).alias("expected"))

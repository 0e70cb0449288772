"""Timelines from the overlapping status log: one status per moment, rentals and turnarounds.

All times are whole seconds. A row of the log covers its start up to, not
including, its end. Without an end it lasts until the vehicle's next later
start, or without limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.long_series import BLOCK, exact_medians, in_blocks, running
from martkit.operators.periods import FOREVER, winning_periods

_DAY = 86400


def covering_rows(history: DataFrame) -> DataFrame:
    """The log in blocks, with the seconds ``s`` and ``e`` that each row covers; rows that cover nothing are left out.

    A row that covers time without limit ends at ``FOREVER``.
    """
    rows = history.select("vehicle_id", "history_id", "status", F.unix_timestamp("start_time").alias("s"), F.unix_timestamp("end_time").alias("_end"))
    rows = running(in_blocks(rows, ["vehicle_id"], "s"), ["vehicle_id"], "s", {"_next": F.col("s")}, ahead=True)
    rows = rows.withColumn("e", F.coalesce("_end", "_next", F.lit(FOREVER)))
    return rows.where("e > s").select("vehicle_id", "history_id", "status", "s", "e", BLOCK)


def status_timeline(history: DataFrame) -> DataFrame:
    """(vehicle_id, status, start_time, end_time): the longest periods in which a vehicle keeps one status.

    Where several rows cover a moment, the latest start gives the status, ties
    by the greatest ``history_id``; when that row ends, the same rule picks among
    those still running. ``end_time`` is NULL if the period has no limit.
    """
    rows = covering_rows(history).withColumnsRenamed({"vehicle_id": "series", "status": "value", "history_id": "tie"})
    return winning_periods(rows).select(
        F.col("series").alias("vehicle_id"),
        F.col("value").alias("status"),
        F.timestamp_seconds("s").alias("start_time"),
        F.when(F.col("e") < FOREVER, F.timestamp_seconds("e")).alias("end_time"),
    )


def _rental_starts(history: DataFrame) -> DataFrame:
    """Per vehicle and second in which rentals start: how long they last, and the latest end of those before."""
    rentals = covering_rows(history).where("status = 'ONRENT'").groupBy("vehicle_id", BLOCK, "s").agg(F.max("e").alias("e"))
    return running(rentals, ["vehicle_id"], "s", {"before": F.col("e")})


def rented_periods(history: DataFrame) -> DataFrame:
    """(vehicle_id, s, e): the longest periods in which a vehicle is on rent, in seconds; overlapping rows count once."""
    starts = _rental_starts(history)
    begins = F.when(F.col("before").isNull() | (F.col("s") > F.col("before")), F.col("s"))
    periods = running(starts, ["vehicle_id"], "s", {"begin": begins}, inclusive=True)
    return periods.groupBy("vehicle_id", "begin").agg(F.max("e").alias("e")).withColumnRenamed("begin", "s")


def _homes(vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    return vehicles.select("vehicle_id", "location_id").join(locations.select("location_id", "location_name"), "location_id")


def peak_rentals(history: DataFrame, vehicles: DataFrame, locations: DataFrame, year: int = 2024) -> DataFrame:
    """Per home location and UTC day of the year, the most vehicles on rent at one moment, and the first such moment.

    Starts count +1 and ends -1. They are summed per location and second, then
    over the seconds of each day, on top of the vehicles on rent at its midnight.
    """
    begin, end = F.unix_date(F.make_date(F.lit(year), F.lit(1), F.lit(1))), F.unix_date(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    low, high = begin.cast("long") * _DAY, end.cast("long") * _DAY
    homes = _homes(vehicles, locations)
    inside = rented_periods(history).select("vehicle_id", F.greatest("s", low).alias("s"), F.least("e", high).alias("e")).where("s < e")
    steps = F.explode(F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("step")), F.struct(F.col("e").alias("t"), F.lit(-1).alias("step"))))
    changes = inside.join(homes, "vehicle_id").select("location_id", steps.alias("x")).select("location_id", "x.t", "x.step")
    midnights = locations.select("location_id", F.explode(F.sequence(low, high - _DAY, F.lit(_DAY).cast("long"))).alias("t"), F.lit(0).alias("step"))
    seconds = changes.unionByName(midnights).where(F.col("t") < high).groupBy("location_id", "t").agg(F.sum("step").alias("step"))
    seconds = seconds.withColumn("day", F.floor(F.col("t") / _DAY).cast("int"))
    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("location_id", "day").agg(F.sum("step").alias("_sum")).select("location_id", "day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    counts = seconds.withColumn("_within", F.sum("step").over(Window.partitionBy("location_id", "day").orderBy("t"))).join(carried, ["location_id", "day"])
    peaks = counts.groupBy("location_id", "day").agg(F.max(F.struct((F.col("_within") + F.col("_carried")).alias("n"), (-F.col("t")).alias("t"))).alias("peak"))
    fleets = homes.groupBy("location_id", "location_name").agg(F.count("*").alias("fleet_vehicles"))
    return peaks.where("peak.n > 0").join(fleets, "location_id").select(
        "location_id",
        "location_name",
        F.date_from_unix_date("day").alias("day"),
        "fleet_vehicles",
        F.col("peak.n").alias("peak_vehicles"),
        F.timestamp_seconds(-F.col("peak.t")).alias("peak_time"),
    )


def rental_turnaround(history: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Per home location, how many hours vehicles stand between a rental and their next one.

    Gaps of one second come from rounding and don't end a rental.
    """
    gaps = _rental_starts(history).where("s > before + 1").select("vehicle_id", (F.col("s") - F.col("before")).alias("gap"))
    placed = gaps.join(_homes(vehicles, locations), "vehicle_id")
    hours = F.lit(3600.0)
    figures = placed.groupBy("location_id", "location_name").agg(F.count("*").alias("turnarounds"), (F.sum("gap") / F.count("*") / hours).alias("mean_hours"), (F.max("gap") / hours).alias("max_hours"))
    medians = exact_medians(placed, ["location_id"], "gap").select("location_id", (F.col("median") / hours).alias("median_hours"))
    return figures.join(medians, "location_id").select("location_id", "location_name", "turnarounds", "mean_hours", "median_hours", "max_hours")

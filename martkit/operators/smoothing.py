"""The two neighbour-blending revenue smoothers of the sales reports.

Both blend a sale with one neighbour: ``0.2 * x + 0.8 * (0.2 * neighbour)``,
falling back to ``x`` when there is no neighbour or its value is NULL. They
are not recursive averages (see :mod:`martkit.operators.ewma` for that).

Repeated rows (whole copies of a sale) are first counted, the blend is done on
distinct rows, and the counts are expanded at the end with
:func:`martkit.operators.skew.expand_counts`, so a heavily repeated sale never
sits in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.skew import expand_counts
from martkit.session import checkpointed

OUTPUT = ["sale_id", "sale_date", "revenue", "ewma"]
_BUCKET_IDS = 1 << 18


def _blend(x: Column, neighbour: Column) -> Column:
    """``0.2 x + 0.8 (0.2 n)`` in exact decimals, as double; ``x`` when the neighbour is NULL."""
    weight = F.lit(Decimal("0.2"))
    keep = F.lit(Decimal("0.8"))
    blended = weight * x + keep * (weight * neighbour)
    return F.when(neighbour.isNull(), x.cast("double")).otherwise(blended.cast("double"))


def _count_copies(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))


def previous_id_pairs(sales: DataFrame) -> DataFrame:
    """Each distinct sale with the revenue of each sale whose id is one lower (a left self-join).

    Returns ``sale_id, sale_date, revenue, neighbour, _n`` where ``_n`` is the
    number of output rows the pair stands for (copies multiply). Instead of
    joining the ledger with itself, each distinct row is grouped twice, once
    under its own id and once under its id + 1, so one aggregation brings every
    sale together with its predecessor.
    """
    counted = _count_copies(sales.select("sale_id", "sale_date", "revenue"))
    row = F.struct("sale_date", "revenue", F.col("_copies").alias("n"))
    roles = F.array(
        F.struct(F.col("sale_id").alias("key"), F.lit(True).alias("self"), row.alias("r")),
        F.struct((F.col("sale_id") + F.lit(1)).alias("key"), F.lit(False).alias("self"), row.alias("r")),
    )
    tagged = counted.select(F.explode(roles).alias("t")).select("t.key", "t.self", "t.r")
    grouped = tagged.groupBy("key").agg(
        F.collect_list(F.when(F.col("self"), F.col("r"))).alias("selves"),
        F.collect_list(F.when(~F.col("self"), F.col("r"))).alias("prevs"),
    )
    pairs = grouped.select("key", F.explode("selves").alias("s"), "prevs").select(
        "key", "s", F.explode_outer("prevs").alias("p")
    )
    return pairs.select(
        F.col("key").alias("sale_id"),
        F.col("s.sale_date").alias("sale_date"),
        F.col("s.revenue").alias("revenue"),
        F.col("p.revenue").alias("neighbour"),
        (F.col("s.n") * F.coalesce(F.col("p.n"), F.lit(1))).alias("_n"),
    )


def blend_previous_id(sales: DataFrame) -> DataFrame:
    """Each sale blended with the sale(s) whose id is one lower; a gap in ids gives ``x``."""
    pairs = previous_id_pairs(sales)
    out = pairs.select("sale_id", "sale_date", "revenue", _blend(F.col("revenue"), F.col("neighbour")).alias("ewma"), "_n")
    return expand_counts(out, "_n").select(*OUTPUT)


def day_neighbours(sales: DataFrame, following: bool = True, bucket_ids: int = _BUCKET_IDS) -> DataFrame:
    """Each sale with the revenue of the next (or previous) sale of the same date, by sale_id.

    Returns ``sale_id, sale_date, revenue, neighbour, _n``. A copy's neighbour
    is its twin, except for the last copy (first, looking back), whose
    neighbour is the adjacent id. A busy date is split into sale_id buckets:
    the window runs per (date, bucket), and a bucket's edge row takes the edge
    row of the adjacent non-empty bucket of that date.
    """
    # The counted rows feed both the window and the bucket-edge table: keep one
    # computed copy instead of counting (and shuffling) the ledger twice.
    counted = checkpointed(
        _count_copies(sales.select("sale_id", "sale_date", "revenue")).withColumn(
            "_bucket", F.floor(F.col("sale_id") / F.lit(bucket_ids))
        )
    )
    order = [F.col("sale_id"), F.col("revenue").asc_nulls_first()]
    w = Window.partitionBy("sale_date", "_bucket").orderBy(*order)
    shift = F.lead if following else F.lag
    local = counted.select(
        "*",
        shift("revenue").over(w).alias("_near"),
        shift(F.lit(True)).over(w).isNull().alias("_edge"),
        # The row a neighbouring bucket needs: this bucket's first row looking ahead, its last looking back.
        (shift(F.lit(True), -1).over(w).isNull()).alias("_handoff"),
    )
    ends = local.where("_handoff").select("sale_date", "_bucket", "revenue")
    wb = Window.partitionBy("sale_date").orderBy("_bucket")
    across = ends.select("sale_date", "_bucket", shift(F.col("revenue")).over(wb).alias("_across"))
    # One row per (date, bucket) on the right: every row looks up its bucket's neighbour.
    rows = local.join(across, ["sale_date", "_bucket"], "left")
    nearest = F.when(F.col("_edge"), F.col("_across")).otherwise(F.col("_near"))
    variants = F.array(
        F.struct(F.col("revenue").alias("neighbour"), (F.col("_copies") - F.lit(1)).alias("n")),
        F.struct(nearest.alias("neighbour"), F.lit(1).cast("long").alias("n")),
    )
    out = rows.select("sale_id", "sale_date", "revenue", F.explode(variants).alias("_v"))
    return out.select("sale_id", "sale_date", "revenue", F.col("_v.neighbour").alias("neighbour"), F.col("_v.n").alias("_n"))


def blend_next_in_day(sales: DataFrame, bucket_ids: int = _BUCKET_IDS) -> DataFrame:
    """Each sale blended with the next sale of the same date, in sale_id order."""
    pairs = day_neighbours(sales, following=True, bucket_ids=bucket_ids)
    out = pairs.select("sale_id", "sale_date", "revenue", _blend(F.col("revenue"), F.col("neighbour")).alias("ewma"), "_n")
    return expand_counts(out, "_n").select(*OUTPUT)


def weighted_neighbour(sales: DataFrame, following: bool, out: str, bucket_ids: int = _BUCKET_IDS) -> DataFrame:
    """Each sale with ``0.2 x`` of its next (or previous) sale that day, NULL at the day's end."""
    pairs = day_neighbours(sales, following=following, bucket_ids=bucket_ids)
    weighted = (F.lit(Decimal("0.2")) * F.col("neighbour")).cast("double")
    rows = pairs.select("sale_id", "sale_date", "revenue", weighted.alias(out), "_n")
    return expand_counts(rows, "_n").select("sale_id", "sale_date", "revenue", out)


def previous_id_revenue(sales: DataFrame) -> DataFrame:
    """Each sale with the revenue of each sale whose id is one lower (NULL when none)."""
    rows = previous_id_pairs(sales).withColumnRenamed("neighbour", "prev_revenue")
    return expand_counts(rows, "_n").select("sale_id", "sale_date", "revenue", "prev_revenue")

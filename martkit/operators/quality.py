"""Named quality rules: per-rule pass/fail counts and a clean/quarantine split.

A rule is a name and a condition that is true for a passing row. A condition
that evaluates to NULL (missing or unreadable input) counts as a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYER = "layer"
CLEAN = "clean"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column

    def passed(self) -> Column:
        return F.coalesce(self.passes, F.lit(False))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the failed rules, in rule order (empty when clean)."""
    flags = [F.when(~r.passed(), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*flags))


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed`` (passed + failed = rows).

    A single aggregation evaluates every rule in one pass over the data; the
    per-rule columns are then turned into rows.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.passed()).alias(f"p{i}"))
        aggs.append(F.count_if(~r.passed()).alias(f"f{i}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(r.name).alias("rule"), F.col(f"p{i}").alias("passed"), F.col(f"f{i}").alias("failed"))
        for i, r in enumerate(rules)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.rule", "r.passed", "r.failed")


def split_by_rules(checked: DataFrame, root: str, rules_col: str = "failed_rules") -> tuple[str, str]:
    """Store clean and quarantined rows in one pass, under ``root/layer=clean|quarantine``.

    Both layers keep ``rules_col`` (empty for clean rows). Returns the paths of
    the clean and the quarantine layer.
    """
    layer = F.when(F.size(F.col(rules_col)) == 0, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    checked.withColumn(LAYER, layer).write.mode("overwrite").partitionBy(LAYER).parquet(root)
    base = root.rstrip("/")
    return f"{base}/{LAYER}={CLEAN}", f"{base}/{LAYER}={QUARANTINE}"

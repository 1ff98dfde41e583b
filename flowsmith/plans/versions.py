"""Comparison of two published versions of the same capture days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.session import col


def compare_versions(a: DataFrame, b: DataFrame, day: str = "capture_day", label: str = "label") -> DataFrame:
    """Per day: flows that are unchanged, only relabelled, or in one version alone.

    Flows have no key, so they are paired by value, each in one pair at most:
    first those equal in every column, then those equal but for the label.
    Null equals null and NaN equals NaN. Copies are counted before the shuffle,
    so a flow that repeats very often is no hot key.
    """
    columns = [col(c) for c in a.columns]
    sides = [f.select(*columns, F.lit(x).alias("_a"), F.lit(1 - x).alias("_b")) for f, x in ((a, 1), (b, 0))]
    equal = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    same = F.least("_a", "_b")
    flows = equal.groupBy(*[col(c) for c in a.columns if c != label]).agg(
        F.sum(same).alias("_same"), F.sum(F.col("_a") - same).alias("_a"), F.sum(F.col("_b") - same).alias("_b")
    )
    renamed = F.least("_a", "_b")
    return flows.groupBy(day).agg(
        F.sum(F.col("_same") + F.col("_a")).alias("flows_a"),
        F.sum(F.col("_same") + F.col("_b")).alias("flows_b"),
        F.sum("_same").alias("unchanged"),
        F.sum(renamed).alias("relabelled"),
        F.sum(F.col("_a") - renamed).alias("only_a"),
        F.sum(F.col("_b") - renamed).alias("only_b"),
    )

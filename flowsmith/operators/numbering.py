"""Dense 0-based numbering of rows in sort order, within groups, without one big task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.session import lookup_side

# Rows one numbering task may hold. Larger groups are cut into ranges at
# sampled boundaries and numbered range by range in parallel.
ROWS_PER_RANGE = 1_000_000


def number_within(
    df: DataFrame,
    group: str,
    order: str,
    out: str = "idx",
    rows_per_range: int = ROWS_PER_RANGE,
    total: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based rank of ``order`` within ``group`` (values distinct per group).

    Small inputs are numbered with one window per group. Large inputs are split
    into ranges of ``order`` whose boundaries come from a sample; each range is
    numbered by its own window and shifted by the row count of the ranges
    before it, so no task ever holds more than about ``rows_per_range`` rows.
    """
    total = df.count() if total is None else total
    if total <= rows_per_range:
        w = Window.partitionBy(group).orderBy(order)
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
    else:
        ranges = math.ceil(total / rows_per_range)
        fraction = min(1.0, ranges * 64 / total)
        sample = sorted(r[0] for r in df.select(order).sample(fraction, seed=7).collect() if r[0] is not None)
        step = max(1, len(sample) // ranges)
        bounds = sorted(set(sample[step::step]))
        bound_arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<string>")
        ranged = df.withColumn("_range", F.size(F.filter(bound_arr, lambda b: b <= F.col(order))))
    counts = ranged.groupBy(group, "_range").count()
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("count").over(
                Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("count")
    n_offsets = offsets.count()
    w = Window.partitionBy(group, "_range").orderBy(order)
    return (
        ranged.join(lookup_side(offsets, n_offsets), [group, "_range"], "left")
        .withColumn(out, (F.row_number().over(w) - 1 + F.col("_offset")).cast("long"))
        .drop("_range", "_offset")
    )

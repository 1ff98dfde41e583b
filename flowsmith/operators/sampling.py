"""Exact-size uniform sampling without replacement, fully distributed.

Each row gets a keyed uniform draw ``u``; the sample is the ``n`` rows with
the smallest ``(u, keys)``. ``orderBy(u).limit(n)`` would end in a single
task holding ``n`` rows, so instead:

1. count the rows (``N``); if ``N <= n`` the input is returned whole;
2. keep candidates with ``u`` below a threshold chosen so that about
   ``n + 8 sqrt(n)`` rows pass (widened and retried in the rare case fewer
   than ``n`` do), and write them as a table in the shared folder;
3. count candidates per bucket of ``u`` (a bounded number of buckets of about
   a thousand rows each), find the bucket holding the ``n``-th candidate, and
   order only that bucket's rows to find the exact cut.

The result has exactly ``n`` rows, is the same for the same salt on any
partitioning, and never passes more than a bounded bucket through one task
or the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.draws import uniform_unit
from flowsmith.session import materialize


def capped_sample(df: DataFrame, n: int | None, salt: int = 42, keys: tuple[str, ...] = ("_row_file", "_row_pos")) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement; ``n`` None or 0 keeps all.

    ``keys`` must identify rows uniquely (repeated rows must differ in them).
    """
    if not n:
        return df
    total = df.count()
    if total <= n:
        return df
    u = uniform_unit(salt, "sample", *[F.col(k) for k in keys])
    scored = df.withColumn("_u", u)
    order = F.struct(F.col("_u"), *[F.col(k) for k in keys])
    spare = 8.0 * math.sqrt(n) + 64
    threshold = min(1.0, (n + spare) / total)
    while True:
        candidates = materialize(scored.where(F.col("_u") < F.lit(threshold)), "sample-candidates")
        found = candidates.count()
        if found >= n or threshold >= 1.0:
            break
        threshold = min(1.0, threshold * 1.5 + spare / total)
    if found > n:
        candidates = _cut_at(candidates, n, found, threshold, order, keys)
    return candidates.drop("_u")


# Candidate rows per bucket when locating the n-th candidate, and the most buckets.
ROWS_PER_BUCKET = 1_000
MAX_BUCKETS = 1_000_000


def _cut_at(candidates: DataFrame, n: int, found: int, threshold: float, order, keys) -> DataFrame:
    """The ``n`` candidates with the smallest order, via a bucket histogram of ``u``."""
    buckets = max(1, min(MAX_BUCKETS, found // ROWS_PER_BUCKET))
    bucket = F.least(F.floor(F.col("_u") / F.lit(threshold) * F.lit(buckets)), F.lit(buckets - 1)).cast("long")
    tagged = candidates.withColumn("_b", bucket)
    counts = sorted((r["_b"], r["count"]) for r in tagged.groupBy("_b").count().collect())
    before = 0
    for b, c in counts:
        if before + c >= n:
            boundary, need = b, n - before
            break
        before += c
    edge = tagged.where(F.col("_b") == boundary).select(order.alias("_o")).collect()
    cut = sorted(r["_o"] for r in edge)[need - 1]
    types = dict((f.name, f.dataType) for f in candidates.schema.fields)
    cut_col = F.struct(
        F.lit(cut["_u"]).cast("double").alias("_u"),
        *[F.lit(cut[k]).cast(types[k]).alias(k) for k in keys],
    )
    return tagged.where((F.col("_b") < boundary) | ((F.col("_b") == boundary) & (order <= cut_col))).drop("_b")

"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key is hot if it holds more than one in this many rows


def join_hot(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row per key and in ``n`` the number of ``rows`` that hold it.

    Hot keys are broadcast, so their rows stay where they are; there are fewer than ``HOT_SHARE`` of
    them for ``total`` rows. The other keys are shuffled. ``n`` is not returned.
    """
    hot = F.col("n") * HOT_SHARE > total
    few = F.broadcast(lookup.where(hot).drop("n"))
    others = rows.join(few.select(key), key, "left_anti").join(lookup.where(~hot).drop("n"), key)
    return rows.join(few, key).unionByName(others)

"""Merging the small files that streams leave in a day store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.sources.store import PARTITIONS, DayStore

RETENTION = dt.timedelta(days=7)  # how long readers may go on with replaced files


def files_and_rows(store: DayStore) -> DataFrame | None:
    """Per day and class: flows, their forward packets, and the files that a reader opens for them."""
    flows = store.read(files=True)
    if flows is None:
        return None
    return flows.groupBy(*PARTITIONS).agg(
        F.count("*").alias("flows"),
        F.coalesce(F.sum("tot_fwd_pkts"), F.lit(0)).alias("fwd_pkts"),
        F.count_distinct("_file").alias("files"),
    )


def compact(store: DayStore, retention: dt.timedelta = RETENTION) -> DataFrame:
    """Merge the files of each day and class, delete files replaced for longer than ``retention``, and report the effect.

    Readers are never disturbed: those that have begun finish on the files that they began with.
    """
    before = files_and_rows(store)
    if before is None:
        return store.spark.createDataFrame(
            [], "capture_day string, traffic_class string, flows long, fwd_pkts long, files_before long, files_after long"
        )
    opened = store.spark.createDataFrame(before.select(*PARTITIONS, F.col("files").alias("files_before")).collect())
    store.merge_files()
    store.remove_replaced(retention)
    after = files_and_rows(store).withColumnRenamed("files", "files_after")
    return after.join(opened, list(PARTITIONS)).select(*PARTITIONS, "flows", "fwd_pkts", "files_before", "files_after")

"""Flows that land after their day was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.timestamps import landed_late
from flowsmith.plans.ingest import DEFAULT_SALT, ingest, load_pools, load_sources, private_slots, typed_days
from flowsmith.session import work_dir
from flowsmith.sources.days import FlowSources
from flowsmith.sources.store import DayStore
from flowsmith.streaming.common import table_glob
from flowsmith.streaming.flows import enrich_stream


def merge_late_flows(
    spark: SparkSession, tables_dir: str, store: DayStore, checkpoint_dir: str, salt: int = DEFAULT_SALT
) -> DataFrame:
    """Store each typed day's punctual flows, then add the late ones to it as a stream.

    Days already stored are left as they are, and a stream that stopped goes on from its checkpoint,
    so a call after a stop adds just what is missing. A day that only late flows have reached so far is
    still built from its source, beside them. Returns what the store now holds, with a column ``late``.
    """
    sources, pools = load_sources(spark, tables_dir), load_pools(spark, tables_dir)
    days = typed_days(sources)
    punctual = FlowSources(sources.catalog, typed=sources.typed.where(~landed_late()))
    ingest(punctual, pools, store, days, salt=salt, read_back=False, keep_added=True)
    # A late flow draws from the mixed pool of its whole day.
    slots = private_slots({r["capture_day"]: r["flows"] for r in sources.flow_counts(days).collect()}, days)
    late = F.col("capture_day").isin(*days) & landed_late()
    flows = enrich_stream(
        spark, table_glob(tables_dir, "flow_records"), pools, store.root, checkpoint_dir, salt, slots, wanted=late, store=store
    )
    return flows.withColumn("late", landed_late())


def late_flow_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "late-flows")
    return merge_late_flows(spark, tables_dir, DayStore(spark, f"{out}/store", new=True), f"{out}/checkpoint")

"""Ingestion of capture days and feed snapshots from files in a landing folder."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from flowsmith.operators.pools import AddressPools, build_pools
from flowsmith.plans.ingest import DEFAULT_SALT, ingest, text_days
from flowsmith.sources.days import FlowSources
from flowsmith.sources.landing import read_landing
from flowsmith.sources.store import DayStore
from flowsmith.sources.tables import read_table

FIRST = ("capture_day", "traffic_class", "src_ip", "dst_ip")


def load_folder(spark: SparkSession, tables_dir: str, folder: str) -> tuple[FlowSources, AddressPools]:
    """Sources and pools from files in ``folder``.

    Only the catalog, the feed registry and the pinned addresses are read as
    tables. Days and feeds without a readable file are skipped and printed.
    """
    registry = read_table(spark, tables_dir, "feed_registry")
    landing = read_landing(read_table(spark, tables_dir, "capture_days"), registry, folder)
    for kind, name, path in landing.skipped:
        print(f"skipped {kind} {name}: no readable file at {path}")
    return landing.sources, build_pools(landing.feed_lines, registry, read_table(spark, tables_dir, "pinned_ips"))


def ingest_folder(
    spark: SparkSession, tables_dir: str, folder: str, store: DayStore, salt: int = DEFAULT_SALT
) -> DataFrame | None:
    """Enrich and store every catalogued day that has a file in ``folder``; return the stored flows.

    Columns that only a few days have come last. Returns None if no day has a file.
    """
    sources, pools = load_folder(spark, tables_dir, folder)
    days = text_days(sources)
    if not days:
        return None
    flows = ingest(sources, pools, store, days, salt=salt).flows
    carried = Counter(t["column_name"] for t in sources.parsed_text(days).day_types)
    data = sorted((c for c in flows.columns if c not in FIRST), key=lambda c: 2 * carried[c] < len(days))
    return flows.select(*FIRST, *[f"`{c}`" for c in data])

"""Streaming maintenance of the address pools from arriving feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.operators.pools import KINDS, drop_skipped_lines, extract_ipv4
from flowsmith.session import lookup_side
from flowsmith.sources.feeds import enabled_feeds
from flowsmith.streaming.common import landing_stream, latest_snapshot, run_to_end, snapshot_writer


def pool_stream(
    spark: SparkSession,
    source: str,
    registry: DataFrame,
    pinned: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Keep (kind, ip) with the first line that named it and its number of sightings.

    Lines of enabled feeds are filtered and scanned for addresses as they
    arrive; a stateful aggregate keeps min(line_no) and the sighting count per
    address, so the result does not depend on arrival order. Pinned addresses
    are merged in at read time (first_line_no null, sightings 0 if only pinned).
    """
    feeds = enabled_feeds(registry)
    lines = landing_stream(spark, source).join(lookup_side(feeds, feeds.count()), "feed_name", "inner")
    found = extract_ipv4(drop_skipped_lines(lines), "line", ["kind", "feed_name", "line_no"])
    state = found.groupBy("kind", "ip").agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("sightings")
    )
    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(snapshot_writer(snapshot_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    seen = latest_snapshot(spark, snapshot_dir, ["kind", "ip"], ["first_line_no", "sightings"])
    pins = pinned.where(F.col("kind").isin(*KINDS)).select("kind", "ip").distinct()
    return (
        seen.join(pins, ["kind", "ip"], "full")
        .select("kind", "ip", "first_line_no", F.coalesce(F.col("sightings"), F.lit(0)).cast("long").alias("sightings"))
    )

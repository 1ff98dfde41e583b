"""IP feed snapshots: which feeds count and the lines they delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.session import lookup_side


def enabled_feeds(registry: DataFrame) -> DataFrame:
    """Registered feeds whose ``enabled`` flag is true; an absent (null) flag is off."""
    return registry.where(F.col("enabled").eqNullSafe(True)).select("feed_name", "kind")


def feed_scan(feed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines of every enabled feed with the feed's kind.

    Disabled and unregistered feeds contribute nothing; a feed whose fetch
    failed simply has no lines. Lines are returned verbatim.
    Columns: kind, feed_name, line_no, line.
    """
    feeds = enabled_feeds(registry)
    n = feeds.count()
    return feed_lines.join(lookup_side(feeds, n), "feed_name", "inner").select(
        "kind", "feed_name", "line_no", "line"
    )


def silent_feeds(feed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Enabled feeds that delivered no lines (a failed fetch), to report them."""
    delivered = feed_lines.select("feed_name").distinct()
    return enabled_feeds(registry).join(delivered, "feed_name", "left_anti")

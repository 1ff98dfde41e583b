"""Which stored version of a day was current when a flow landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.session import lookup_side


def flows_by_version(flows: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the flows that each version of a capture day held, and those that landed while it was current.

    ``flows`` has capture_day and landed_at, ``versions`` is (capture_day, run_id, written_at). A version is current from
    its writing to that of the next one; of versions written at the same time, the one with the highest run id is. Returns
    capture_day, run_id, written_at, ``held`` and ``missed``, with a row without run id for flows from before their day's first version.

    Only versions that are current at some time on a calendar date are compared with the flows of that date,
    so a long history costs a flow no more than a short one.
    """
    in_order = Window.partitionBy("capture_day").orderBy("written_at", "run_id")
    versions = versions.select("capture_day", "run_id", "written_at").distinct()
    spans = versions.withColumn("until", F.lead("written_at").over(in_order))
    dates = flows.groupBy("capture_day").agg(F.max("landed_at").alias("last"), F.min("landed_at").alias("first"))
    spans = spans.join(dates, "capture_day").where("written_at <= last and (until is null or until > greatest(written_at, first))")
    begin, end = F.to_date(F.greatest("written_at", "first")), F.to_date(F.least("until", "last"))
    spans = spans.withColumn("landed_on", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 DAY"))))
    spans = spans.select("capture_day", "landed_on", "run_id", "written_at", "until")
    landed = flows.select("capture_day", F.to_date("landed_at").alias("landed_on"), "landed_at")
    inside = (F.col("landed_at") >= F.col("written_at")) & (F.col("until").isNull() | (F.col("landed_at") < F.col("until")))
    small = lookup_side(spans, spans.count()).withColumnsRenamed({"capture_day": "_day", "landed_on": "_on"})
    current = landed.join(small, (F.col("capture_day") == F.col("_day")) & (F.col("landed_on") == F.col("_on")) & inside, "left")
    missed = current.groupBy("capture_day", "run_id", "written_at").agg(F.count("*").alias("missed"))

    # Versions under which no flow landed count 0; what a version held is what landed before it.
    every = versions.join(dates.select("capture_day"), "capture_day").select("*", F.lit(0).cast("long").alias("missed"))
    counts = missed.unionByName(every).groupBy("capture_day", "run_id", "written_at").agg(F.sum("missed").alias("missed"))
    before = Window.partitionBy("capture_day").orderBy("written_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum("missed").over(before), F.lit(0))
    return counts.select("capture_day", "run_id", "written_at", held.alias("held"), "missed")

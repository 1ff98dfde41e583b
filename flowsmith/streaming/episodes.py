"""Attack episodes per port, followed while flows stream in, with alerts as they open and close.

The stream's state is a count per port and slot of time, each slot as long as the quiet period. Attacks in one slot
always belong together, so episodes are chains of slots. No slot ever expires: a late flow counts in its own slot and
may lengthen or join episodes that closed long ago. A port under constant attack has one row per slot, however many flows hit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsmith.functions.labels import drop_header_residue, is_attack
from flowsmith.functions.timestamps import parse_flow_ts
from flowsmith.streaming.common import landing_stream, latest_snapshot, run_to_end

QUIET_SECONDS = 300
KEYS, VALUES = ["attack", "dst_port", "slot"], ["first_at", "last_at", "flows", "labels"]
EPISODE = ["ended_at", "flows", "labels"]


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def time_slots(flows: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """Attacks per port and slot, and benign flows per slot; flows without a valid start time are left out.

    Benign flows tell how far the stream has come, which closes episodes.
    """
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    timed = drop_header_residue(flows).select(
        is_attack("label").alias("attack"), "dst_port", "label", parse_flow_ts(F.col("flow_ts")).alias("at")
    ).where(F.col("at").isNotNull())
    keys = [F.col("attack"), F.when(F.col("attack"), F.col("dst_port")).alias("dst_port"), F.floor(_seconds(epoch, F.col("at")) / quiet).alias("slot")]
    return timed.groupBy(*keys).agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count("*").alias("flows"),
        F.collect_set(F.when(F.col("attack"), F.col("label"))).alias("labels"),
    )


def episodes(slots: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """Chains of slots in which each attack starts at most ``quiet`` seconds after the one before.

    Returns dst_port (null is a port of its own), started_at, ended_at, flows and labels (distinct, verbatim, in code-point order).
    """
    port = Window.partitionBy("dst_port").orderBy("slot")
    begins = F.coalesce(_seconds(F.lag("last_at").over(port), F.col("first_at")) > quiet, F.lit(True))
    chained = slots.where("attack").withColumn("_begins", begins.cast("int")).withColumn("_chain", F.sum("_begins").over(port))
    return chained.groupBy("dst_port", "_chain").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), F.sum("flows").alias("flows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("labels"),
    ).drop("_chain")


def _with_state(slots: DataFrame, quiet: int) -> DataFrame:
    """Episodes and whether each is still open: the stream has seen no flow beyond its quiet period."""
    latest = slots.agg(F.max("last_at").alias("_now"))
    return episodes(slots, quiet).crossJoin(F.broadcast(latest)).withColumn("open", _seconds(F.col("ended_at"), F.col("_now")) <= quiet).drop("_now")


def alert_changes(before: DataFrame, after: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """What to tell about episodes between two states of the slots: event, dst_port, started_at, ended_at, flows, labels.

    Events are ``opened``, ``closed``, ``reopened``, ``corrected`` (late flows changed a closed episode) and ``withdrawn``
    (late flows moved its start or joined it to an earlier one, which is reported by itself).
    """
    old, new = _with_state(before, quiet).alias("old"), _with_state(after, quiet).alias("new")
    same = F.col("old.dst_port").eqNullSafe(F.col("new.dst_port")) & (F.col("old.started_at") == F.col("new.started_at"))
    known, exists = F.col("old.started_at").isNotNull(), F.col("new.started_at").isNotNull()
    was_open, is_open = F.coalesce("old.open", F.lit(False)), F.coalesce("new.open", F.lit(False))
    changed = ~(F.struct(*[F.col(f"old.{c}") for c in EPISODE]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in EPISODE])))
    events = F.array(
        F.when(exists & ~known, F.lit("opened")),
        F.when(exists & ~is_open & (was_open | ~known), F.lit("closed")),
        F.when(exists & known & ~was_open & is_open, F.lit("reopened")),
        F.when(exists & known & ~was_open & ~is_open & changed, F.lit("corrected")),
        F.when(~exists, F.lit("withdrawn")),
    )
    told = [F.when(exists, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ("dst_port", "started_at", *EPISODE)]
    return old.join(new, same, "full").select(F.explode(F.array_compact(events)).alias("event"), *told)


def episode_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, quiet: int = QUIET_SECONDS, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Follow attack episodes until the available files are consumed; returns (episodes, alerts).

    Each batch adds its slots to ``out_dir/slots`` and its alerts to ``out_dir/alerts``. A batch repeated after a stop gives the
    same rows again, and readers count them once. Alerts carry the number of their batch. To raise them, a batch reads the
    slots so far, never flows.
    """
    slots_dir, alerts_dir = f"{out_dir}/slots", f"{out_dir}/alerts"

    def follow(batch: DataFrame, number: int) -> None:
        batch.withColumn("_batch", F.lit(number).cast("long")).write.mode("append").parquet(slots_dir)
        before, after = (
            latest_snapshot(spark, slots_dir, KEYS, VALUES, upto) for upto in (number - 1, number)
        )
        alerts = alert_changes(before, after, quiet).withColumn("batch", F.lit(number).cast("long"))
        alerts.write.mode("append").parquet(alerts_dir)

    slots = time_slots(landing_stream(spark, source, files_per_batch), quiet)
    query = slots.writeStream.outputMode("update").foreachBatch(follow).option("checkpointLocation", checkpoint_dir)
    run_to_end(query.trigger(availableNow=True).start())
    return episodes(latest_snapshot(spark, slots_dir, KEYS, VALUES), quiet), spark.read.parquet(alerts_dir).distinct()

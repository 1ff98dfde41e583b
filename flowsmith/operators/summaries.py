"""Small summaries of capture days that answer any span of days without reading flows again.

A summary holds the number of flows and two sketches: one of the ports and one of the durations. Sketches of
several days merge into that of the span, and their size doesn't depend on how many flows they cover.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PORT_PRECISION = 14  # ports are counted to within about 1 %
DURATION_PRECISION = 2_000  # ranks of durations are right to within about 0.2 %

STORED = (
    "capture_day string, written_at timestamp_ntz, flows long, first_landed timestamp_ntz, last_landed timestamp_ntz, "
    "ports binary, timed long, durations binary"
)


class DaySummaries:
    """A log of day summaries at ``path``; the latest one of a day counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def stored(self) -> DataFrame:
        try:
            log = self.spark.read.schema(STORED).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], STORED)
        names = [c for c in log.columns if c != "capture_day"]
        latest = log.groupBy("capture_day").agg(F.max_by(F.struct(*names), "written_at").alias("latest"))
        return latest.select("capture_day", "latest.*")

    def renew(self, flows: DataFrame) -> list[str]:
        """Summarise the days whose number of flows or landing times have changed; returns them.

        ``flows`` needs capture_day, landed_at, dst_port and flow_duration. Days that it lacks keep their summary.
        """
        seen = ("flows", "first_landed", "last_landed")
        now = flows.groupBy("capture_day").agg(
            F.count("*").alias("flows"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
        )
        known = self.stored().select("capture_day", *[F.col(c).alias(f"known_{c}") for c in seen])
        same = F.lit(True)
        for c in seen:
            same = same & F.col(c).eqNullSafe(F.col(f"known_{c}"))
        changed = sorted(r["capture_day"] for r in now.join(known, "capture_day", "left").where(~same).select("capture_day").collect())
        if changed:
            self._summarise(flows.where(F.col("capture_day").isin(*changed))).write.mode("append").parquet(self.path)
        return changed

    @staticmethod
    def _summarise(flows: DataFrame) -> DataFrame:
        return flows.groupBy("capture_day").agg(
            F.localtimestamp().alias("written_at"),
            F.count("*").alias("flows"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.hll_sketch_agg("dst_port", PORT_PRECISION).alias("ports"),
            F.count("flow_duration").alias("timed"),
            F.kll_sketch_agg_bigint("flow_duration", DURATION_PRECISION).alias("durations"),
        )

    def spans(self, days: DataFrame | None = None) -> DataFrame:
        """One row for each span from a first day to the same or a later one, in the order of their first landed flow.

        ``days`` (capture_day) limits the days that count. ``ports`` is the number of different ports, ``duration_median`` and
        ``duration_p99`` are durations that occur in the span, or null if no flow has one.
        """
        stored = self.stored() if days is None else self.stored().join(days.select("capture_day").distinct(), "capture_day")
        order = Window.orderBy("first_landed", "capture_day")  # a row per day
        placed = stored.withColumn("place", F.row_number().over(order))
        # Each day takes part in the spans that begin on it or before; sketches are merged as a span grows.
        begun = placed.withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("place"))))
        growing = Window.partitionBy("begin").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = begun.select(
            F.first("capture_day").over(growing).alias("first_day"),
            F.col("capture_day").alias("last_day"),
            F.sum("flows").over(growing).alias("flows"),
            F.hll_sketch_estimate(F.hll_union_agg("ports").over(growing)).alias("ports"),
            F.sum("timed").over(growing).alias("timed"),
            F.kll_merge_agg_bigint("durations").over(growing).alias("durations"),
        )

        def quantile(share: float) -> Column:
            return F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(share)).cast("double"))

        return merged.select(
            "first_day", "last_day", "flows", "ports", quantile(0.5).alias("duration_median"), quantile(0.99).alias("duration_p99")
        )

"""How far an address alone gives away the class of a flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.labels import ATTACK
from flowsmith.operators.enrich import ENDPOINTS
from flowsmith.plans.ingest import DEFAULT_SALT, enrich, load_pools, load_sources, private_slots, text_days, typed_days
from flowsmith.sources.days import union_by_name


def address_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and endpoint with original addresses: how many flows their addresses classify right.

    Each address stands for the more common class of its flows.
    ``majority_rate`` and ``original_rate`` cover the flows with an original address,
    ``enriched_rate`` all flows of the day with the addresses that ingestion
    draws. An enriched rate well above the majority means that a model could
    learn the drawn addresses instead of the traffic.
    """
    sources, pools = load_sources(spark, tables_dir), load_pools(spark, tables_dir)
    typed, text = typed_days(sources), text_days(sources)
    counts = {r["capture_day"]: r["flows"] for r in sources.flow_counts(typed + text).collect()}
    landed = []
    if typed:
        landed.append((sources.typed_flows(typed), typed))
    if text:
        landed.append((sources.parsed_text(text).flows(row_id=True), text))
    both = []
    for flows, days in landed:
        own = {f"own_{e}": F.col(e) if e in flows.columns else F.lit(None).cast("string") for e in ENDPOINTS}
        enriched = enrich(flows.withColumns(own), pools, private_slots(counts, days), DEFAULT_SALT)
        both.append(enriched.select("capture_day", "traffic_class", *ENDPOINTS, *own))
    seen = F.explode(
        F.array(
            *[
                F.struct(F.lit(e).alias("endpoint"), F.lit(drawn).alias("drawn"), F.col(c).alias("ip"))
                for e in ENDPOINTS
                for c, drawn in ((e, True), (f"own_{e}", False))
            ]
        )
    )
    by_address = (
        union_by_name(both)
        .select("capture_day", (F.col("traffic_class") == ATTACK).alias("attack"), seen.alias("at"))
        .where("at.drawn or at.ip <> ''")
        .groupBy("capture_day", "at.endpoint", "at.drawn", "at.ip")
        .agg(F.count("*").alias("n"), F.count_if("attack").alias("attacks"))
        .withColumn("right", F.greatest("attacks", F.col("n") - F.col("attacks")))
    )

    def total(column: str, drawn: bool):
        return F.sum(F.when(F.col("drawn") == drawn, F.col(column)))

    flows, attacks = total("n", False), total("attacks", False)
    return (
        by_address.groupBy("capture_day", "endpoint")
        .agg(
            flows.alias("flows"),
            F.count_if(~F.col("drawn")).alias("addresses"),
            (F.greatest(attacks, flows - attacks) / flows).alias("majority_rate"),
            (total("right", False) / flows).alias("original_rate"),
            (total("right", True) / total("n", True)).alias("enriched_rate"),
        )
        .where("flows > 0")
    )

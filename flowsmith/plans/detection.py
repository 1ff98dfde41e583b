"""Jobs that look for attacks: their signatures, unusual flows, ports whose traffic changes its level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.labels import drop_header_residue
from flowsmith.functions.timestamps import hour_start, parse_flow_ts
from flowsmith.operators import change_points, outliers, signatures
from flowsmith.sources.tables import read_flow_records


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_header_residue(read_flow_records(spark, tables_dir))


def attack_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of port, protocol and flags that a tenth or more of an attack's flows have."""
    return signatures.attack_signatures(_flows(spark, tables_dir))


def unusual_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow with its distance from usual traffic."""
    scored = outliers.unusual_flows(_flows(spark, tables_dir))
    return scored.select("capture_day", "flow_ts", "landed_at", "dst_port", "protocol", "label", "score")


def port_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours at which the traffic of a port jumps or drops. Flows without a valid start time are left out."""
    hour = hour_start(parse_flow_ts(F.col("flow_ts")))
    hourly = _flows(spark, tables_dir).groupBy("dst_port", hour.alias("hour")).agg(F.count("*").alias("flows"))
    return change_points.change_points(hourly.where(F.col("hour").isNotNull()), "dst_port")


_PATTERN = """concat_ws(' ', CASE WHEN bits & 1 > 0 THEN port END, CASE WHEN bits & 2 > 0 THEN proto END, CASE WHEN bits & 4 > 0 THEN 'fin' END,
  CASE WHEN bits & 8 > 0 THEN 'syn' END, CASE WHEN bits & 16 > 0 THEN 'rst' END, CASE WHEN bits & 32 > 0 THEN 'psh' END,
  CASE WHEN bits & 64 > 0 THEN 'ack' END)"""

ATTACK_SIGNATURES_SQL = f"""
WITH flows AS (
  SELECT lower(label) AS attack, 'dst_port=' || dst_port AS port, 'protocol=' || protocol AS proto,
         (dst_port IS NOT NULL)::INT + 2 * (protocol IS NOT NULL)::INT + 4 * coalesce(fin_flag_cnt > 0, false)::INT
         + 8 * coalesce(syn_flag_cnt > 0, false)::INT + 16 * coalesce(rst_flag_cnt > 0, false)::INT
         + 32 * coalesce(psh_flag_cnt > 0, false)::INT + 64 * coalesce(ack_flag_cnt > 0, false)::INT AS held
  FROM flow_records WHERE NOT coalesce(label = 'Label' AND flow_ts = 'Timestamp', false)
),
having_it AS (
  SELECT attack, {_PATTERN} AS pattern, count(*) AS flows FROM flows, (SELECT unnest(range(1, 128))::INT AS bits)
  WHERE bits & held = bits GROUP BY ALL
),
anywhere AS (SELECT pattern, sum(flows) AS flows FROM having_it GROUP BY pattern),
totals AS (SELECT attack, count(*) AS flows FROM flows WHERE attack <> 'benign' GROUP BY attack)
SELECT h.attack, h.pattern, h.flows, h.flows::DOUBLE / t.flows AS support, h.flows::DOUBLE / a.flows AS precision
FROM having_it h JOIN totals t ON h.attack = t.attack JOIN anywhere a ON h.pattern = a.pattern WHERE h.flows * 10 >= t.flows
"""

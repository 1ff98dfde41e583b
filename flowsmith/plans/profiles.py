"""Reports over landed flows: classes per day, ports, protocols, lateness, repeats, dirty values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsmith.functions import labels as L
from flowsmith.functions import values as V
from flowsmith.functions.timestamps import parse_flow_ts
from flowsmith.operators import profiling
from flowsmith.operators.summaries import DaySummaries
from flowsmith.operators.validation import route_valid
from flowsmith.session import work_dir
from flowsmith.sources.tables import read_flow_records, read_table, with_row_key

# Columns of the landed flow table, in order, with their types (used to state
# column-wise SQL of the profiles below).
FLOW_COLUMNS = [
    ("capture_day", "string"), ("flow_ts", "string"), ("landed_at", "timestamp"), ("src_ip", "string"),
    ("dst_ip", "string"), ("dst_port", "bigint"), ("protocol", "bigint"), ("flow_duration", "bigint"),
    ("tot_fwd_pkts", "bigint"), ("tot_bwd_pkts", "bigint"), ("totlen_fwd_pkts", "double"),
    ("totlen_bwd_pkts", "double"), ("fwd_pkt_len_max", "bigint"), ("fwd_pkt_len_mean", "double"),
    ("bwd_pkt_len_mean", "double"), ("flow_byts_s", "double"), ("flow_pkts_s", "double"),
    ("flow_iat_mean", "double"), ("flow_iat_std", "double"), ("fin_flag_cnt", "bigint"),
    ("syn_flag_cnt", "bigint"), ("rst_flag_cnt", "bigint"), ("psh_flag_cnt", "bigint"),
    ("ack_flag_cnt", "bigint"), ("bwd_psh_flags", "bigint"), ("bwd_urg_flags", "bigint"),
    ("fwd_byts_b_avg", "double"), ("init_fwd_win_byts", "bigint"), ("active_mean", "double"),
    ("down_up_ratio", "bigint"), ("label", "string"),
]

# Identifier columns left out of the quantile report.
NOT_STATISTICS = ("dst_port", "protocol")


def _all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flow_records(spark, tables_dir)


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.drop_header_residue(_all(spark, tables_dir))


def _attack() -> F.Column:
    return L.is_attack("label")


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_cardinality(_all(spark, tables_dir))


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_column_cardinality(_all(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    flows = _flows(spark, tables_dir)
    stats = [f.name for f in flows.schema.fields if V.is_numeric(f.dataType) and f.name not in NOT_STATISTICS]
    return profiling.approx_quantiles(flows, stats)


def dirty_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dirty_value_census(_all(spark, tables_dir))


def duplicate_flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeated_rows(_all(spark, tables_dir))


def flow_row_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with a dense, stable row_key; repeats get different keys."""
    return with_row_key(read_table(spark, tables_dir, "flow_records"))


def label_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw label spelling: rows, class, canonical form, and whether trimming would change its class."""
    counts = _all(spark, tables_dir).groupBy("label").agg(F.count("*").alias("rows"))
    canonical = L.canonical_label("label")
    trimmed_attack = ~canonical.eqNullSafe(L.BENIGN)
    return counts.select(
        "label",
        "rows",
        _attack().alias("is_attack"),
        canonical.alias("canonical"),
        (trimmed_attack != _attack()).alias("trim_changes_class"),
    )


def daily_attack_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _flows(spark, tables_dir)
        .groupBy("capture_day")
        .agg(F.count("*").alias("flows"), F.count_if(_attack()).alias("attack_flows"))
        .withColumn("attack_share", F.col("attack_flows") / F.col("flows"))
    )


def port_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination port over every day: flows, attack flows, bytes, share of all flows."""
    flows = _flows(spark, tables_dir)
    both = F.col("totlen_fwd_pkts") + F.col("totlen_bwd_pkts")
    types = {f.name: f.dataType for f in flows.schema.fields}

    def usable(name: str) -> F.Column:
        x = F.col(name)
        return ~(V.is_missing(x, types[name]) | V.is_infinite(x, types[name]))

    finite = usable("totlen_fwd_pkts") & usable("totlen_bwd_pkts")
    per_port = flows.groupBy("dst_port").agg(
        F.count("*").alias("flows"),
        F.count_if(_attack()).alias("attack_flows"),
        F.sum(F.when(finite, both)).cast("double").alias("bytes"),
    )
    # The per-port table is bounded by the port space, so one window over it is cheap.
    return per_port.withColumn("share", F.col("flows") / F.sum("flows").over(Window.partitionBy()))


def protocol_day_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _flows(spark, tables_dir)
        .groupBy("capture_day", "protocol")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(_attack()).alias("attack_flows"),
            F.avg("flow_duration").alias("mean_duration"),
        )
    )


def late_flow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: flows, flows landed more than 24 hours after they started, longest delay in hours."""
    start = parse_flow_ts(F.col("flow_ts"))
    # Both times are wall-clock values without a zone; the difference is taken without converting them.
    delay_us = F.timestamp_diff("MICROSECOND", start, F.col("landed_at"))
    return (
        _flows(spark, tables_dir)
        .withColumn("_delay", delay_us)
        .groupBy("capture_day")
        .agg(
            F.count("*").alias("flows"),
            F.count_if(F.col("_delay") > 24 * 3600 * 1_000_000).alias("late_flows"),
            (F.max("_delay") / F.lit(3600e6)).alias("max_delay_hours"),
        )
    )


def header_residue_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route landed flows: good rows onward, header residue and bad timestamps to a quarantine (returned)."""
    out = work_dir(spark, "validated")
    route_valid(_all(spark, tables_dir), f"{out}/onward", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# -- DuckDB statements of the same results ------------------------------------------------------
_RESIDUE = "coalesce(label = 'Label' AND flow_ts = 'Timestamp', false)"
_ATTACK = "NOT coalesce(lower(label) = 'benign', false)"
_FLOWS = f"(SELECT * FROM flow_records WHERE NOT {_RESIDUE})"


def _missing_sql(name: str, kind: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if kind == "double" else f"({name} IS NULL)"


def _folded_sql(name: str, kind: str) -> str:
    if kind == "double":
        return f"CASE WHEN isnan({name}) THEN NULL WHEN {name} = 0 THEN 0.0 ELSE {name} END"
    return name


ATTACK_FLAG_SQL = f"SELECT *, {_ATTACK} AS is_attack FROM flow_records"

CLASS_SPLIT_SQL = f"""
SELECT *, CASE WHEN {_ATTACK} THEN 'attack' ELSE 'benign' END AS traffic_class FROM {_FLOWS}
"""

DAILY_ATTACK_SHARE_SQL = f"""
SELECT capture_day, count(*) AS flows, count(*) FILTER (WHERE {_ATTACK}) AS attack_flows,
       (count(*) FILTER (WHERE {_ATTACK}))::DOUBLE / count(*) AS attack_share
FROM {_FLOWS} GROUP BY capture_day
"""

PORT_PROFILE_SQL = f"""
SELECT dst_port, count(*) AS flows, count(*) FILTER (WHERE {_ATTACK}) AS attack_flows,
       sum(CASE WHEN isfinite(totlen_fwd_pkts) AND isfinite(totlen_bwd_pkts)
                THEN totlen_fwd_pkts + totlen_bwd_pkts END)::DOUBLE AS bytes,
       count(*)::DOUBLE / (SELECT count(*) FROM {_FLOWS}) AS share
FROM {_FLOWS} GROUP BY dst_port
"""

PROTOCOL_DAY_MIX_SQL = f"""
SELECT capture_day, protocol, count(*) AS flows, count(*) FILTER (WHERE {_ATTACK}) AS attack_flows,
       avg(flow_duration)::DOUBLE AS mean_duration
FROM {_FLOWS} GROUP BY capture_day, protocol
"""

LATE_FLOW_REPORT_SQL = f"""
SELECT capture_day, count(*) AS flows,
       count(*) FILTER (WHERE delay > 86400000000) AS late_flows,
       max(delay) / 3600e6 AS max_delay_hours
FROM (SELECT capture_day,
             epoch_us(landed_at) - epoch_us(try_strptime(flow_ts, '%d/%m/%Y %H:%M:%S')) AS delay
      FROM {_FLOWS})
GROUP BY capture_day
"""

LABEL_VARIANT_REPORT_SQL = f"""
SELECT label, count(*) AS rows, {_ATTACK} AS is_attack,
       lower(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS canonical,
       (NOT coalesce(lower(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'benign', false))
         <> ({_ATTACK}) AS trim_changes_class
FROM flow_records GROUP BY label
"""

DUPLICATE_FLOW_REPORT_SQL = """
WITH g AS (SELECT *, count(*) AS _copies FROM flow_records GROUP BY ALL)
SELECT capture_day, sum(_copies)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(_copies) - count(*))::BIGINT AS repeated_rows, max(_copies)::BIGINT AS max_copies
FROM g GROUP BY capture_day
"""

HEADER_RESIDUE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_RESIDUE} THEN 'header_residue'
                 WHEN try_strptime(flow_ts, '%d/%m/%Y %H:%M:%S') IS NULL
                   OR NOT regexp_matches(flow_ts, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                 THEN 'bad_timestamp' END AS reason
  FROM flow_records
) WHERE reason IS NOT NULL
"""

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, (count(DISTINCT {_folded_sql(n, k)}) "
    f"+ CASE WHEN bool_or({_missing_sql(n, k)}) THEN 1 ELSE 0 END)::BIGINT AS n_distinct FROM flow_records"
    for n, k in FLOW_COLUMNS
)

DIRTY_VALUE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT capture_day, '{n}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE isnan({n})) AS nans, count(*) FILTER (WHERE {n} = 'Infinity'::DOUBLE) AS pos_inf, "
        f"count(*) FILTER (WHERE {n} = '-Infinity'::DOUBLE) AS neg_inf "
        if k == "double"
        else "0::BIGINT AS nans, 0::BIGINT AS pos_inf, 0::BIGINT AS neg_inf "
    )
    + "FROM flow_records GROUP BY capture_day"
    for n, k in FLOW_COLUMNS
    if k in ("bigint", "double")
)


def day_span_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows, ports and durations of every span of typed capture days, answered from one stored summary per day."""
    summaries = DaySummaries(spark, work_dir(spark, "day-summaries"))
    days = read_table(spark, tables_dir, "capture_days").where("source_form = 'typed'")
    summaries.renew(_flows(spark, tables_dir))
    return summaries.spans(days)


# Exact values; the profile's ports and durations are close to them.
DAY_SPAN_PROFILE_SQL = f"""
WITH days AS (
  SELECT capture_day, row_number() OVER (ORDER BY min(landed_at), capture_day) AS place
  FROM {_FLOWS} JOIN capture_days USING (capture_day) WHERE source_form = 'typed' GROUP BY capture_day
)
SELECT a.capture_day AS first_day, b.capture_day AS last_day, count(*) AS flows, count(DISTINCT dst_port) AS ports,
       quantile_disc(flow_duration, 0.5)::DOUBLE AS duration_median, quantile_disc(flow_duration, 0.99)::DOUBLE AS duration_p99
FROM days a JOIN days b ON b.place >= a.place JOIN days d ON d.place BETWEEN a.place AND b.place
JOIN {_FLOWS} f ON f.capture_day = d.capture_day
GROUP BY 1, 2
"""

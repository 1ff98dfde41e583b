"""Jobs over classified and addressed flows.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Reports take the enriched flows of every typed day straight
from the source; only ``ingest_flows`` writes a day store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsmith.functions import ipv4
from flowsmith.functions.labels import drop_header_residue
from flowsmith.operators.enrich import assign_addresses, flag_attacks, with_traffic_class
from flowsmith.operators.pools import mixed_pool, private_addresses, private_slot_counts
from flowsmith.operators.sampling import capped_sample
from flowsmith.plans.ingest import (
    DEFAULT_SALT,
    IngestResult,
    enrich_typed_days,
    ingest,
    load_pools,
    load_sources,
    typed_days,
)
from flowsmith.session import lookup_side, work_dir
from flowsmith.sources.days import TYPED
from flowsmith.sources.store import DayStore
from flowsmith.sources.tables import ROW_FILE, ROW_ID, ROW_POS, read_flow_records, read_table


def ingest_typed_days(spark: SparkSession, tables_dir: str, salt: int = DEFAULT_SALT) -> IngestResult:
    """Ingest every typed catalog day into a new, empty day store."""
    sources = load_sources(spark, tables_dir)
    pools = load_pools(spark, tables_dir)
    store = DayStore(spark, work_dir(spark, "day-store"), new=True)
    return ingest(sources, pools, store, typed_days(sources), salt=salt)


def enriched_typed_days(
    spark: SparkSession, tables_dir: str, salt: int = DEFAULT_SALT, positions: bool = False
) -> IngestResult:
    """The flows that ingesting every typed day would store, without storing them."""
    return enrich_typed_days(load_sources(spark, tables_dir), load_pools(spark, tables_dir), salt, positions)


def _landed_flows(spark: SparkSession, tables_dir: str, positions: bool = False) -> DataFrame:
    return drop_header_residue(read_flow_records(spark, tables_dir, positions=positions))


def _drop_positions(df: DataFrame) -> DataFrame:
    return df.drop(ROW_FILE, ROW_POS, ROW_ID)


# -- classification ---------------------------------------------------------------
def attack_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row, residue and repeats included, with a never-null is_attack."""
    return flag_attacks(read_flow_records(spark, tables_dir))


def class_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed flows (residue removed) tagged 'benign' or 'attack'; classes disjoint and covering."""
    return with_traffic_class(_landed_flows(spark, tables_dir))


# -- address assignment -----------------------------------------------------------------
def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogued days that have landed flow rows."""
    return read_table(spark, tables_dir, "capture_days").where(F.col("source_form") == TYPED).select("capture_day")


def _day_sizes(flows: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Private slots per day of ``flows``, or of ``days``, where a day without flows has none."""
    counts = flows.groupBy("capture_day").agg(F.count("*").alias("flows"))
    if days is not None:
        counts = days.join(counts, "capture_day", "left").withColumn("flows", F.coalesce("flows", F.lit(0)).cast("long"))
    return private_slot_counts(counts)


def assign_attack_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack flows with src_ip drawn uniformly from the malicious pool; other columns unchanged."""
    flows = flag_attacks(_landed_flows(spark, tables_dir, positions=True)).where(F.col("is_attack"))
    pools = load_pools(spark, tables_dir)
    out = assign_addresses(flows, pools, _day_sizes(flows), DEFAULT_SALT, mixed_endpoints=False)
    return _drop_positions(out).drop("is_attack")


def assign_mixed_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flows: dst_ip and benign src_ip drawn from the day's mixed pool; attack src_ip kept."""
    landed = _landed_flows(spark, tables_dir, positions=True).join(_typed(spark, tables_dir), "capture_day", "left_semi")
    flows = flag_attacks(landed)
    pools = load_pools(spark, tables_dir)
    out = assign_addresses(flows, pools, _day_sizes(flows), DEFAULT_SALT, attack_sources=False)
    return with_traffic_class(_drop_positions(out).drop("is_attack"))


def private_ip_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed day, min(10000, flows) generated RFC 1918 addresses: capture_day, slot, block, ip."""
    return private_addresses(_day_sizes(_landed_flows(spark, tables_dir), _typed(spark, tables_dir)), DEFAULT_SALT)


def mixed_pool_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed day, the benign pool then the private slots: capture_day, idx, ip, origin."""
    pools = load_pools(spark, tables_dir)
    return mixed_pool(pools, _day_sizes(_landed_flows(spark, tables_dir), _typed(spark, tables_dir)), DEFAULT_SALT)


# -- ingestion and what it produced -----------------------------------------------------------
def ingest_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched flows of every typed day, read back from a freshly written day store."""
    return ingest_typed_days(spark, tables_dir).flows


def _malicious_members(result: IngestResult) -> DataFrame:
    pools = result.pools
    return lookup_side(pools.kind("malicious").select(F.col("ip").alias("_mal_ip")), pools.malicious_size)


def _benign_members(result: IngestResult, name: str) -> DataFrame:
    pools = result.pools
    return lookup_side(
        pools.kind("benign").select(F.col("ip").alias(name), F.lit(True).alias(f"{name}_benign")),
        pools.benign_size,
    )


def day_class_endpoint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and class: flows, distinct sources and destinations, sources in the malicious pool."""
    result = enriched_typed_days(spark, tables_dir)
    flows = result.flows.join(_malicious_members(result), F.col("src_ip") == F.col("_mal_ip"), "left")
    return flows.groupBy("capture_day", "traffic_class").agg(
        F.count("*").alias("flows"),
        F.count_distinct("src_ip").alias("distinct_src"),
        F.count_distinct("dst_ip").alias("distinct_dst"),
        F.count("_mal_ip").alias("src_in_malicious_pool"),
    )


def endpoint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and class: rows, and rows whose source and destination come from the right pool."""
    result = enriched_typed_days(spark, tables_dir)
    flows = (
        result.flows.join(_malicious_members(result), F.col("src_ip") == F.col("_mal_ip"), "left")
        .join(_benign_members(result, "_bsrc"), F.col("src_ip") == F.col("_bsrc"), "left")
        .join(_benign_members(result, "_bdst"), F.col("dst_ip") == F.col("_bdst"), "left")
    )
    src_ok = F.when(
        F.col("traffic_class") == "attack", F.col("_mal_ip").isNotNull()
    ).otherwise(F.col("_bsrc_benign").isNotNull() | ipv4.is_private(F.col("src_ip")))
    dst_ok = F.col("_bdst_benign").isNotNull() | ipv4.is_private(F.col("dst_ip"))
    return flows.groupBy("capture_day", "traffic_class").agg(
        F.count("*").alias("rows"),
        F.count_if(src_ok).alias("src_ok"),
        F.count_if(dst_ok).alias("dst_ok"),
    )


def _mixed_draws(result: IngestResult) -> DataFrame:
    """Every address drawn from a mixed pool: each dst_ip and each benign src_ip."""
    benign_source = F.when(F.col("traffic_class") == "benign", F.col("src_ip"))
    return result.flows.select("capture_day", F.explode(F.array_compact(F.array("dst_ip", benign_source))).alias("ip"))


def private_block_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawn private endpoints per RFC 1918 block, with each block's share."""
    result = enriched_typed_days(spark, tables_dir)
    draws = _mixed_draws(result).join(_benign_members(result, "_b"), F.col("ip") == F.col("_b"), "left")
    private = draws.where(F.col("_b_benign").isNull()).select(ipv4.private_block(F.col("ip")).alias("block"))
    counts = private.groupBy("block").agg(F.count("*").alias("endpoints"))
    total = F.sum("endpoints").over(Window.partitionBy())
    return counts.withColumn("share", F.col("endpoints") / total)


def mixed_draw_public_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: mixed-pool draws, those landing on benign-pool addresses, and the expected share."""
    result = enriched_typed_days(spark, tables_dir)
    g = result.pools.benign_size
    draws = _mixed_draws(result).join(_benign_members(result, "_b"), F.col("ip") == F.col("_b"), "left")
    per_day = draws.groupBy("capture_day").agg(
        F.count("*").alias("mixed_draws"), F.count_if(F.col("_b_benign").isNotNull()).alias("public_draws")
    )
    flows = {o.capture_day: o.flows for o in result.outcomes}
    sizes = spark.createDataFrame(
        [(d, g / (g + min(10_000, n))) for d, n in flows.items() if n is not None],
        "capture_day string, expected_share double",
    )
    # One row per requested day, built from the catalog-sized outcome list.
    return per_day.join(F.broadcast(sizes), "capture_day", "left").select(
        "capture_day",
        "mixed_draws",
        "public_draws",
        (F.col("public_draws") / F.col("mixed_draws")).alias("public_share"),
        "expected_share",
    )


def top_attack_sources(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k sources with the most attack flows (ties by address)."""
    flows = enriched_typed_days(spark, tables_dir).flows.where(F.col("traffic_class") == "attack")
    counts = flows.groupBy("capture_day", "src_ip").agg(F.count("*").alias("flows"))
    w = Window.partitionBy("capture_day").orderBy(F.desc("flows"), F.asc("src_ip"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("capture_day", "rank", "src_ip", "flows")
    )


def endpoint_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """n enriched flows drawn uniformly without replacement: src_ip, dst_ip, label."""
    flows = enriched_typed_days(spark, tables_dir, positions=True).flows
    return capped_sample(flows, n, DEFAULT_SALT, keys=(ROW_FILE, ROW_POS)).select("src_ip", "dst_ip", "label")


def label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct label string of the enriched flows (missing as '0') with its code and row count."""
    from flowsmith.operators.features import label_vocabulary as vocabulary

    return vocabulary(enriched_typed_days(spark, tables_dir).flows, "label").select("label", "code", "rows")


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-null raw label of the enriched flows, largest first."""
    flows = enriched_typed_days(spark, tables_dir).flows
    return (
        flows.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("rows"), F.asc("label"))
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: attack, benign and total rows, both pool sizes and days returned."""
    result = enriched_typed_days(spark, tables_dir)
    counts = result.flows.agg(
        F.count_if(F.col("traffic_class") == "attack").alias("attack_rows"),
        F.count_if(F.col("traffic_class") == "benign").alias("benign_rows"),
        F.count("*").alias("total_rows"),
        F.count_distinct("capture_day").alias("days"),
    )
    return counts.select(
        "attack_rows",
        "benign_rows",
        "total_rows",
        F.lit(result.pools.malicious_size).cast("long").alias("malicious_pool_size"),
        F.lit(result.pools.benign_size).cast("long").alias("benign_pool_size"),
        "days",
    )


def approx_distinct_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and class: exact flows, approximate distinct sources and destinations (about 1% error)."""
    flows = enriched_typed_days(spark, tables_dir).flows
    return flows.groupBy("capture_day", "traffic_class").agg(
        F.count("*").alias("flows"),
        F.approx_count_distinct("src_ip", 0.01).alias("approx_src"),
        F.approx_count_distinct("dst_ip", 0.01).alias("approx_dst"),
    )



# -- DuckDB statements of the results that do not depend on the draws ------------------------------
_TYPED_FLOWS = """
typed_days AS (SELECT capture_day FROM capture_days WHERE source_form = 'typed'),
flows AS (
  SELECT f.* FROM flow_records f JOIN typed_days USING (capture_day)
  WHERE NOT coalesce(f.label = 'Label' AND f.flow_ts = 'Timestamp', false)
)"""

LABEL_VOCABULARY_SQL = f"""
WITH {_TYPED_FLOWS}
SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS code, rows
FROM (SELECT coalesce(label, '0') AS label, count(*) AS rows FROM flows GROUP BY 1)
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {_TYPED_FLOWS}
SELECT label, count(*) AS rows FROM flows WHERE label IS NOT NULL GROUP BY label ORDER BY rows DESC, label
"""


def run_summary_sql(pool_members: str) -> str:
    """The run summary stated over the tables, given the pool CTEs of the feed statements."""
    return f"""
WITH {pool_members}, {_TYPED_FLOWS}
SELECT count(*) FILTER (WHERE NOT coalesce(lower(label) = 'benign', false)) AS attack_rows,
       count(*) FILTER (WHERE coalesce(lower(label) = 'benign', false)) AS benign_rows,
       count(*) AS total_rows,
       (SELECT count(*) FROM pool WHERE kind = 'malicious') AS malicious_pool_size,
       (SELECT count(*) FROM pool WHERE kind = 'benign') AS benign_pool_size,
       count(DISTINCT capture_day) AS days
FROM flows
"""


def _run_summary_statement() -> str:
    from flowsmith.plans.feeds import POOL_CTES

    return run_summary_sql(POOL_CTES)


RUN_SUMMARY_SQL = _run_summary_statement()

DECODE_LABELS_SQL = f"""
WITH {_TYPED_FLOWS},
vocabulary AS (
  SELECT l, (row_number() OVER (ORDER BY l) - 1)::BIGINT AS code
  FROM (SELECT DISTINCT coalesce(label, '0') AS l FROM flows)
)
SELECT v.code, v.l AS label FROM flows f JOIN vocabulary v ON coalesce(f.label, '0') = v.l
"""

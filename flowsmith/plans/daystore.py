"""Jobs that write, read back, reconcile and export the day store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.labels import drop_header_residue, is_attack, traffic_class
from flowsmith.plans.ingest import IngestResult, ingest, load_pools, load_sources, typed_days
from flowsmith.session import work_dir
from flowsmith.sources.days import TYPED
from flowsmith.sources.store import CLASSES, DayStore
from flowsmith.sources.tables import read_flow_records, read_table


def _ingest_into_new_store(spark: SparkSession, tables_dir: str) -> tuple[DayStore, IngestResult]:
    sources = load_sources(spark, tables_dir)
    store = DayStore(spark, work_dir(spark, "day-store"), new=True)
    return store, ingest(sources, load_pools(spark, tables_dir), store, typed_days(sources))


def stored_class_report(store: DayStore) -> DataFrame:
    """Per stored day and class: rows written and whether the day's completion marker is there."""
    rows = [
        (day, cls, int(held[f"{cls}_rows"]), True) for day, held in store.stored_days().items() if held["complete"] for cls in CLASSES
    ]
    return store.spark.createDataFrame(rows, "capture_day string, traffic_class string, flows long, has_marker boolean")


def class_split_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every typed day as a benign and an attack dataset; report what each class holds."""
    store, _ = _ingest_into_new_store(spark, tables_dir)
    return stored_class_report(store)


def day_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completely stored day read back, tagged with its day and class."""
    store, _ = _ingest_into_new_store(spark, tables_dir)
    return store.read()


def reconcile_store(store: DayStore, landed: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days``: source rows, rows stored per class, and whether they agree class by class.

    A day that the store lacks has no stored rows and doesn't match.
    """
    source = (
        drop_header_residue(landed)
        .withColumn("_class", traffic_class(is_attack("label")))
        .groupBy("capture_day")
        .agg(
            F.count("*").alias("source_flows"),
            F.count_if(F.col("_class") == "benign").alias("_src_benign"),
            F.count_if(F.col("_class") == "attack").alias("_src_attack"),
        )
    )
    flows = store.read()
    if flows is None:
        flows = landed.sparkSession.createDataFrame([], "capture_day string, traffic_class string")
    stored = flows.groupBy("capture_day").agg(
        F.count_if(F.col("traffic_class") == "benign").alias("stored_benign"),
        F.count_if(F.col("traffic_class") == "attack").alias("stored_attack"),
    )
    known = days.select("capture_day").distinct().join(source, "capture_day", "left").join(stored, "capture_day", "left")
    joined = known.fillna(0)
    complete = days.sparkSession.createDataFrame([(d, True) for d, held in store.stored_days().items() if held["complete"]], "capture_day string, _complete boolean")
    joined = joined.join(complete, "capture_day", "left")
    matches = (
        F.coalesce("_complete", F.lit(False))
        & (F.col("source_flows") == F.col("stored_benign") + F.col("stored_attack"))
        & (F.col("_src_benign") == F.col("stored_benign"))
        & (F.col("_src_attack") == F.col("stored_attack"))
    )
    return joined.select("capture_day", "source_flows", "stored_benign", "stored_attack", matches.alias("matches"))


def store_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, _ = _ingest_into_new_store(spark, tables_dir)
    days = read_table(spark, tables_dir, "capture_days").where(F.col("source_form") == TYPED)
    return reconcile_store(store, read_flow_records(spark, tables_dir), days)


def day_store_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every stored day and class as headered CSV; report rows stored and rows read back."""
    store, _ = _ingest_into_new_store(spark, tables_dir)
    out = work_dir(spark, "csv-export")
    rows = [(r["capture_day"], r["traffic_class"], r["rows"], r["path"]) for r in store.export_csv(out)]
    report = spark.createDataFrame(rows, "capture_day string, traffic_class string, rows long, path string")
    schema = "line string, capture_day string, traffic_class string"
    back = spark.read.schema(schema).option("header", True).csv(out).groupBy("capture_day", "traffic_class")
    return report.join(back.agg(F.count("*").alias("csv_rows")), ["capture_day", "traffic_class"], "left").select(
        "capture_day", "traffic_class", "rows", F.coalesce("csv_rows", F.lit(0)).cast("long").alias("csv_rows"), "path"
    )


_STORED_COUNTS = """
typed_days AS (SELECT capture_day FROM capture_days WHERE source_form = 'typed'),
flows AS (
  SELECT f.*, CASE WHEN coalesce(lower(f.label) = 'benign', false) THEN 'benign' ELSE 'attack' END AS cls
  FROM flow_records f JOIN typed_days USING (capture_day)
  WHERE NOT coalesce(f.label = 'Label' AND f.flow_ts = 'Timestamp', false)
)"""

CLASS_SPLIT_SINK_SQL = f"""
WITH {_STORED_COUNTS},
per_class AS (
  SELECT DISTINCT capture_day, 'benign' AS traffic_class FROM flows
  UNION ALL
  SELECT DISTINCT capture_day, 'attack' AS traffic_class FROM flows
),
counts AS (SELECT capture_day, cls AS traffic_class, count(*) AS flows FROM flows GROUP BY 1, 2)
SELECT p.capture_day, p.traffic_class, coalesce(c.flows, 0)::BIGINT AS flows, true AS has_marker
FROM per_class p LEFT JOIN counts c USING (capture_day, traffic_class)
"""

STORE_ROW_RECONCILIATION_SQL = f"""
WITH {_STORED_COUNTS}
SELECT capture_day, count(f.cls) AS source_flows,
       count(*) FILTER (WHERE cls = 'benign') AS stored_benign,
       count(*) FILTER (WHERE cls = 'attack') AS stored_attack,
       true AS matches
FROM typed_days LEFT JOIN flows f USING (capture_day) GROUP BY capture_day
"""

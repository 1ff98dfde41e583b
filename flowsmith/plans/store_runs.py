"""Start a day store from the recorded markers, then run the store-level plans on it.

The marker table describes a store as a previous run left it; its rows are
copied into a fresh store's marker log so the plans see that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.plans.ingest import load_pools, load_sources
from flowsmith.plans.runs import forced_refresh, incremental_load, replay_runs
from flowsmith.session import work_dir
from flowsmith.sources.store import DayStore
from flowsmith.sources.tables import read_table


def seeded_store(spark: SparkSession, tables_dir: str) -> DayStore:
    store = DayStore(spark, work_dir(spark, "seeded-store"), new=True)
    markers = read_table(spark, tables_dir, "store_markers")
    store.record_markers(
        markers.select(
            "capture_day",
            "traffic_class",
            F.lit("seeded").alias("run_id"),
            "draw_salt",
            F.lit(None).cast("long").alias("rows"),
            "completed",
            "written_at",
        )
    )
    return store


def incremental_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = seeded_store(spark, tables_dir)
    return incremental_load(load_sources(spark, tables_dir), load_pools(spark, tables_dir), store, salt=42)


def forced_day_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = seeded_store(spark, tables_dir)
    days = sorted(r[0] for r in read_table(spark, tables_dir, "store_markers").select("capture_day").distinct().collect())
    return forced_refresh(load_sources(spark, tables_dir), load_pools(spark, tables_dir), store, days, salt=7)


def run_request_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = seeded_store(spark, tables_dir)
    requests = read_table(spark, tables_dir, "run_requests")
    return replay_runs(load_sources(spark, tables_dir), load_pools(spark, tables_dir), store, requests)


_SOURCE_COUNTS = r"""
heads AS (SELECT capture_day, chunk_no, regexp_replace(line, '\r$', '') AS header FROM flow_csv_lines WHERE line_no = 1),
text_counts AS (
  SELECT l.capture_day, count(*) AS flows FROM flow_csv_lines l JOIN heads h USING (capture_day, chunk_no)
  WHERE regexp_replace(l.line, '\r$', '') <> h.header GROUP BY l.capture_day
),
typed_counts AS (
  SELECT capture_day, count(*) AS flows FROM flow_records
  WHERE NOT coalesce(label = 'Label' AND flow_ts = 'Timestamp', false) GROUP BY capture_day
),
source_counts AS (
  SELECT c.capture_day, CASE WHEN c.source_form = 'typed' THEN coalesce(t.flows, 0)
                             WHEN c.source_form = 'text' THEN coalesce(x.flows, 0) END AS flows
  FROM capture_days c LEFT JOIN typed_counts t USING (capture_day) LEFT JOIN text_counts x USING (capture_day)
),
stored AS (
  SELECT capture_day, arg_max(draw_salt, written_at) AS salt FROM store_markers WHERE completed
  GROUP BY capture_day HAVING count(DISTINCT traffic_class) = 2
)"""

INCREMENTAL_DAY_LOAD_SQL = f"""
WITH {_SOURCE_COUNTS}
SELECT c.capture_day,
       CASE WHEN c.source_form NOT IN ('typed', 'text') THEN 'skipped'
            WHEN s.capture_day IS NOT NULL THEN 'reused' ELSE 'built' END AS status,
       CASE WHEN c.source_form NOT IN ('typed', 'text') THEN NULL
            WHEN s.capture_day IS NOT NULL THEN s.salt ELSE 42 END::BIGINT AS draw_salt,
       n.flows::BIGINT AS flows
FROM capture_days c LEFT JOIN stored s USING (capture_day) LEFT JOIN source_counts n USING (capture_day)
"""

FORCED_DAY_REFRESH_SQL = f"""
WITH {_SOURCE_COUNTS},
requested AS (
  SELECT DISTINCT capture_day FROM store_markers JOIN capture_days USING (capture_day) WHERE source_form = 'typed'
),
class_counts AS (
  SELECT capture_day,
         CASE WHEN coalesce(lower(label) = 'benign', false) THEN 'benign' ELSE 'attack' END AS traffic_class,
         count(*) AS flows
  FROM flow_records WHERE NOT coalesce(label = 'Label' AND flow_ts = 'Timestamp', false) GROUP BY 1, 2
),
per_class AS (
  SELECT capture_day, 'benign' AS traffic_class FROM requested
  UNION ALL
  SELECT capture_day, 'attack' AS traffic_class FROM requested
)
SELECT p.capture_day, p.traffic_class, coalesce(cc.flows, 0)::BIGINT AS flows, 'rebuilt' AS status, 7::BIGINT AS draw_salt
FROM per_class p LEFT JOIN class_counts cc USING (capture_day, traffic_class)
"""

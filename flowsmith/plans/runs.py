"""Run-level plans: restart after a stop, forced refresh, replay of a run log, the command line, the notebook."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.operators.pools import AddressPools
from flowsmith.operators.sampling import capped_sample
from flowsmith.plans.features import SAMPLE_CAP, preprocess_sample
from flowsmith.plans.ingest import DEFAULT_SALT, ingest, load_pools, load_sources, typed_days
from flowsmith.session import work_dir
from flowsmith.sources.days import TEXT, TYPED, FlowSources
from flowsmith.sources.store import CLASSES, DayStore
from flowsmith.sources.tables import ROW_FILE, ROW_POS, read_table

# The two most recent typed days, explored in the interactive session.
NOTEBOOK_DAYS = ("Thursday-13-11-2025", "Friday-14-11-2025")


def incremental_load(
    sources: FlowSources, pools: AddressPools, store: DayStore, salt: int = DEFAULT_SALT
) -> DataFrame:
    """Process every catalog day not yet stored completely; reuse the others untouched.

    One row per catalog day: status ('built', 'reused', 'skipped'), the salt
    its stored addresses carry and the source's flow count.
    """
    spark = sources.catalog.sparkSession
    days = sorted(sources.forms())
    result = ingest(sources, pools, store, days, force=False, salt=salt, read_back=False)
    available = [o.capture_day for o in result.outcomes if o.status != "skipped"]
    counts = dict(result.flow_counts)
    missing = [d for d in available if d not in counts]
    if missing:
        counts.update({r["capture_day"]: r["flows"] for r in sources.flow_counts(missing).collect()})
    rows = [
        (o.capture_day, o.status, o.draw_salt if o.status != "skipped" else None,
         counts.get(o.capture_day, 0) if o.status != "skipped" else None)
        for o in result.outcomes
    ]
    return spark.createDataFrame(rows, "capture_day string, status string, draw_salt long, flows long")


def forced_refresh(
    sources: FlowSources, pools: AddressPools, store: DayStore, days: list[str], salt: int
) -> DataFrame:
    """Rebuild ``days`` whole with ``salt``; report rows now stored per day and class."""
    spark = sources.catalog.sparkSession
    result = ingest(sources, pools, store, days, force=True, salt=salt, read_back=False)
    current = store.stored_days()
    rows = []
    for o in result.outcomes:
        run = current.get(o.capture_day)
        for cls in CLASSES:
            stored = int(run[f"{cls}_rows"] or 0) if run else 0
            rows.append((o.capture_day, cls, stored, o.status, o.draw_salt))
    return spark.createDataFrame(
        rows, "capture_day string, traffic_class string, flows long, status string, draw_salt long"
    )


def replay_runs(sources: FlowSources, pools: AddressPools, store: DayStore, requests: DataFrame) -> DataFrame:
    """Apply logged runs in request order against ``store``; report each run's effect per day.

    The run log is a small control table: its rows are read to the driver and
    each run becomes one ingestion, so later runs see earlier runs' results.
    """
    spark = sources.catalog.sparkSession
    log = requests.orderBy("requested_at", "run_id").collect()
    runs: dict[int, dict] = {}
    for r in log:
        run = runs.setdefault(r["run_id"], {"days": [], "force": r["force"], "salt": r["draw_salt"]})
        run["days"].append(r["capture_day"])
    rows = []
    for run_id, run in runs.items():
        days = [d for d in dict.fromkeys(run["days"]) if d is not None]
        if not days:
            rows.append((run_id, None, "rejected", None))
            continue
        result = ingest(sources, pools, store, days, force=bool(run["force"]), salt=int(run["salt"]), read_back=False)
        rows += [(run_id, o.capture_day, o.status, o.draw_salt) for o in result.outcomes]
    return spark.createDataFrame(rows, "run_id long, capture_day string, status string, draw_salt long")


@dataclass
class RunReport:
    counts: dict
    features: DataFrame | None


def command_line_run(
    sources: FlowSources,
    pools: AddressPools,
    store: DayStore,
    days: list[str],
    force: bool = False,
    sample: int | None = None,
    salt: int = DEFAULT_SALT,
) -> RunReport:
    """Ingest ``days``, preprocess all rows or a uniform sample of ``sample``, count everything."""
    result = ingest(sources, pools, store, days, force=force, salt=salt, positions=True)
    status = [o.status for o in result.outcomes]
    counts = {
        "days_requested": len(days),
        "days_built": sum(s in ("built", "rebuilt") for s in status),
        "days_reused": status.count("reused"),
        "days_skipped": sum(s in ("skipped", "kept") for s in status),
        "malicious_pool_size": pools.malicious_size,
        "benign_pool_size": pools.benign_size,
    }
    if result.flows is None:
        counts.update(total_records=0, attack_records=0, benign_records=0, preprocessed_rows=0, feature_columns=0)
        return RunReport(counts, None)
    totals = result.flows.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("traffic_class") == "attack").alias("attack"),
        F.count_if(F.col("traffic_class") == "benign").alias("benign"),
    ).first()
    features = preprocess_sample(result.flows.drop("traffic_class"), sample, salt)
    counts.update(
        total_records=totals["total"],
        attack_records=totals["attack"],
        benign_records=totals["benign"],
        preprocessed_rows=features.count(),
        feature_columns=len(features.columns),
    )
    return RunReport(counts, features)


CLI_COLUMNS = (
    "days_requested", "days_built", "days_reused", "days_skipped", "total_records", "attack_records",
    "benign_records", "malicious_pool_size", "benign_pool_size", "preprocessed_rows", "feature_columns",
)


def cli_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command-line run over every typed day into an empty store; one row of run counts."""
    sources = load_sources(spark, tables_dir)
    store = DayStore(spark, work_dir(spark, "cli-store"), new=True)
    report = command_line_run(sources, load_pools(spark, tables_dir), store, typed_days(sources), sample=SAMPLE_CAP)
    print("flows stored:", report.counts["total_records"])
    print("feature rows:", report.counts["preprocessed_rows"])
    return spark.createDataFrame(
        [tuple(int(report.counts[c]) for c in CLI_COLUMNS)], ", ".join(f"{c} long" for c in CLI_COLUMNS)
    )


def notebook_explore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactive session on the two latest typed days: label counts of the enriched rows.

    Also preprocesses the capped sample, shows ten random rows' endpoints and
    label, and prints the total record count, as the session does.
    """
    sources = load_sources(spark, tables_dir)
    forms = sources.forms()
    days = [d for d in NOTEBOOK_DAYS if forms.get(d) in (TYPED, TEXT)]
    if not days:
        return spark.createDataFrame([], "label string, rows long")
    store = DayStore(spark, work_dir(spark, "notebook-store"), new=True)
    result = ingest(sources, load_pools(spark, tables_dir), store, days, positions=True)
    if result.flows is None:
        return spark.createDataFrame([], "label string, rows long")
    features = preprocess_sample(result.flows.drop("traffic_class"), SAMPLE_CAP)
    print("feature rows:", features.count())
    capped_sample(result.flows, 10, DEFAULT_SALT, keys=(ROW_FILE, ROW_POS)).select("src_ip", "dst_ip", "label").show(
        truncate=False
    )
    print("flows stored:", result.flows.count())
    return (
        result.flows.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("rows"), F.asc("label"))
    )


NOTEBOOK_EXPLORE_SQL = f"""
SELECT label, count(*) AS rows
FROM flow_records f JOIN capture_days c USING (capture_day)
WHERE c.source_form IN ('typed', 'text') AND f.capture_day IN {NOTEBOOK_DAYS!r}
  AND NOT coalesce(f.label = 'Label' AND f.flow_ts = 'Timestamp', false) AND f.label IS NOT NULL
GROUP BY label ORDER BY rows DESC, label
"""

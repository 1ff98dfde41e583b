"""Ingestion: build pools, enrich every requested day, store it by class, return the union.

A day is the unit of work and of reuse. Days already stored completely are
reused with the addresses they were drawn with; the others are enriched and
written as a new run of the day store. All days of one source form that need
building are enriched and written by a single Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.labels import is_attack, traffic_class
from flowsmith.operators.enrich import assign_addresses, endpoint_columns
from flowsmith.operators.pools import PRIVATE_PER_DAY_CAP, AddressPools, build_pools
from flowsmith.sources.days import TEXT, TYPED, FlowSources
from flowsmith.sources.store import DayStore
from flowsmith.sources.tables import ROW_FILE, ROW_POS, read_flow_records, read_table

DEFAULT_SALT = 42


@dataclass
class DayOutcome:
    capture_day: str
    status: str  # built, rebuilt, reused, kept, skipped
    source_form: str | None
    draw_salt: int | None
    flows: int | None


@dataclass
class IngestResult:
    """Union of the requested stored days, what happened to each day, and the pools."""

    flows: DataFrame | None
    outcomes: list[DayOutcome] = field(default_factory=list)
    pools: AddressPools | None = None
    flow_counts: dict[str, int] = field(default_factory=dict)

    def outcome_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(o.capture_day, o.status, o.source_form, o.draw_salt, o.flows) for o in self.outcomes]
        return spark.createDataFrame(
            rows, "capture_day string, status string, source_form string, draw_salt long, flows long"
        )


def load_sources(spark: SparkSession, tables_dir: str) -> FlowSources:
    return FlowSources(
        catalog=read_table(spark, tables_dir, "capture_days"),
        typed=read_flow_records(spark, tables_dir, positions=True),
        text=read_table(spark, tables_dir, "flow_csv_lines"),
    )


def load_pools(spark: SparkSession, tables_dir: str) -> AddressPools:
    return build_pools(
        read_table(spark, tables_dir, "feed_lines"),
        read_table(spark, tables_dir, "feed_registry"),
        read_table(spark, tables_dir, "pinned_ips"),
    )


def enrich(
    flows: DataFrame,
    pools: AddressPools,
    day_sizes: DataFrame | dict[str, int],
    salt: int,
    row_id: str = "_rid",
    positions: bool = False,
) -> DataFrame:
    """Classify and address flows: capture_day, traffic_class, src_ip, dst_ip, other columns.

    ``flows`` holds the source columns plus ``row_id``; ``day_sizes`` gives
    the private slots of each day, as a day -> slots map or a
    (capture_day, private_slots) DataFrame. With ``positions`` the source
    positions of the rows stay, last.
    """
    flagged = flows.withColumn("_attack", is_attack("label" if "label" in flows.columns else None))
    addressed = assign_addresses(flagged, pools, day_sizes, salt, row_id=row_id, attack_col="_attack")
    ordered = endpoint_columns(addressed.withColumn("traffic_class", traffic_class(F.col("_attack"))))
    data = [c for c in ordered.columns if c not in ("src_ip", "dst_ip", "capture_day", "traffic_class", "_attack", row_id)]
    data = [c for c in data if not c.startswith("_row_") and not c.startswith("_present_")]
    kept = [ROW_FILE, ROW_POS] if positions else []
    return ordered.select("capture_day", "traffic_class", "src_ip", "dst_ip", *[F.col(f"`{c}`") for c in data], *kept)


def private_slots(counts: dict[str, int], days: list[str], cap: int | None = PRIVATE_PER_DAY_CAP) -> dict[str, int]:
    """Private addresses in each day's mixed pool: its flows, at most ``cap``."""
    flows = {d: int(counts.get(d, 0)) for d in days}
    return flows if cap is None else {d: min(cap, n) for d, n in flows.items()}


def enrich_typed_days(sources: FlowSources, pools: AddressPools, salt: int, positions: bool = False) -> IngestResult:
    """Enriched flows of every typed day straight from the source, with nothing written.

    The rows equal those that ``ingest`` stores with the same salt. Reports
    read them here, so that Spark scans just the columns that they need.
    """
    days = typed_days(sources)
    counts = {r["capture_day"]: r["flows"] for r in sources.flow_counts(days).collect()}
    flows = enrich(sources.typed_flows(days), pools, private_slots(counts, days), salt, positions=positions)
    outcomes = [DayOutcome(d, "read", TYPED, salt, int(counts.get(d, 0))) for d in days]
    return IngestResult(flows, outcomes, pools, counts)


def build_days(
    sources: FlowSources,
    pools: AddressPools,
    store: DayStore,
    days: list[str],
    salt: int,
    flows_per_day: dict[str, int] | None = None,
    keep_added: bool = False,
) -> dict[tuple[str, str], int]:
    """Enrich and store ``days``; one write job per source form.

    ``flows_per_day`` may pass flow counts already collected, saving a scan.
    """
    forms = sources.forms()
    if flows_per_day is None:
        flows_per_day = {r["capture_day"]: r["flows"] for r in sources.flow_counts(days).collect()}
    written: dict[tuple[str, str], int] = {}
    typed_days = [d for d in days if forms.get(d) == TYPED]
    text_days = [d for d in days if forms.get(d) == TEXT]

    if typed_days:
        flows = sources.typed_flows(typed_days)
        written.update(store.write_days(enrich(flows, pools, private_slots(flows_per_day, typed_days), salt), typed_days, salt, keep_added))
    if text_days:
        flows = sources.parsed_text(text_days).flows(row_id=True)
        written.update(store.write_days(enrich(flows, pools, private_slots(flows_per_day, text_days), salt), text_days, salt, keep_added))
    return written


def ingest(
    sources: FlowSources,
    pools: AddressPools,
    store: DayStore,
    days: list[str] | None,
    force: bool = False,
    salt: int = DEFAULT_SALT,
    positions: bool = False,
    read_back: bool = True,
    keep_added: bool = False,
) -> IngestResult:
    """Ingest ``days`` into ``store`` and return their union.

    Unknown days and days without a source are skipped (a forced day without
    a source keeps its stored data: 'kept'). Without ``force`` a stored day is
    'reused'; otherwise it is 'built' (or 'rebuilt' when forced) with ``salt``.
    A day listed twice is handled once. Raises ``ValueError`` for no days.
    With ``read_back`` off, only the outcomes are returned (no flows), and reused days are not counted.
    A day to which only a stream has added flows is built like any other. The build replaces
    those flows, as its source holds them too; ``keep_added`` keeps them, for sources that don't.
    """
    requested = [d for d in dict.fromkeys(days or []) if d is not None]
    if not requested:
        raise ValueError("no capture days requested")
    forms = sources.forms()
    stored = store.stored_days()
    available = [d for d in requested if forms.get(d) in (TYPED, TEXT)]
    built = {d for d, held in stored.items() if held["complete"]}
    to_build = [d for d in available if force or d not in built]
    counts: dict[str, int] = {}
    if counted := available if read_back else to_build:
        if to_parse := [d for d in to_build if forms[d] == TEXT]:
            sources.parsed_text(to_parse)  # their flows are then counted without another look at the lines
        counts = {r["capture_day"]: r["flows"] for r in sources.flow_counts(counted).collect()}
    build_days(sources, pools, store, to_build, salt, flows_per_day=counts, keep_added=keep_added)
    stored_after = store.stored_days() if to_build else stored
    outcomes = []
    for d in requested:
        form = forms.get(d)
        if d not in available:
            status = "kept" if (force and d in built) else "skipped"
        elif d in to_build:
            status = "rebuilt" if force else "built"
        else:
            status = "reused"
        after = stored_after.get(d)
        outcomes.append(
            DayOutcome(
                d,
                status,
                form,
                int(after["draw_salt"]) if after and after["draw_salt"] is not None else None,
                int(counts.get(d, 0)) if d in available and read_back else None,
            )
        )
    flows = store.read(requested, positions=positions, stored=stored_after) if read_back else None
    return IngestResult(flows, outcomes, pools, counts)


def typed_days(sources: FlowSources) -> list[str]:
    return sorted(d for d, form in sources.forms().items() if form == TYPED)


def text_days(sources: FlowSources) -> list[str]:
    return sorted(d for d, form in sources.forms().items() if form == TEXT)

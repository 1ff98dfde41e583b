"""The day store: round trips, reuse, forced replacement, interrupted runs, CSV export."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsmith.operators.pools import build_pools
from flowsmith.operators.sampling import capped_sample
from flowsmith.plans.daystore import reconcile_store
from flowsmith.plans.ingest import enrich_typed_days, ingest
from flowsmith.sources.days import FlowSources
from flowsmith.sources.store import DayStore

FLOWS = "capture_day string, flow_ts string, src_ip string, dst_ip string, dst_port long, label string"


def _setup(spark, tmp_path, rows):
    # Flows, feeds and days made up for the test.
    catalog = spark.createDataFrame(
        [("d1", "d1.csv", None, "typed"), ("d2", "d2.csv", None, "typed"), ("d3", "d3.csv", None, "none")],
        "capture_day string, file_name string, attack_note string, source_form string",
    )
    flows_path = str(tmp_path / "flows")
    spark.createDataFrame(rows, FLOWS).coalesce(1).write.parquet(flows_path)
    typed = spark.read.parquet(flows_path)
    typed = typed.select(
        "*",
        F.col("_metadata.file_path").alias("_row_file"),
        F.col("_metadata.row_index").alias("_row_pos"),
    ).withColumn("_rid", F.xxhash64("_row_file", "_row_pos"))
    lines = spark.createDataFrame(
        [("m", 1, "198.51.100.7"), ("b", 1, "192.0.2.44")], "feed_name string, line_no long, line string"
    )
    registry = spark.createDataFrame(
        [(1, "m", "malicious", "x", True), (2, "b", "benign", "y", True)],
        "feed_id long, feed_name string, kind string, location string, enabled boolean",
    )
    pinned = spark.createDataFrame([], "kind string, ip string")
    sources = FlowSources(catalog=catalog, typed=typed)
    return sources, build_pools(lines, registry, pinned), DayStore(spark, str(tmp_path / "store"))


ROWS = [
    ("d1", "01/01/2025 00:00:00", None, None, 80, "Benign"),
    ("d1", "01/01/2025 00:00:01", None, None, 80, "Benign"),
    ("d1", "01/01/2025 00:00:02", None, None, 22, " Benign"),
    ("d1", "Timestamp", None, None, None, "Label"),
    ("d2", "02/01/2025 00:00:00", None, None, 53, None),
]


def test_round_trip_and_reuse(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    first = ingest(sources, pools, store, ["d1", "d2", "d3", "nowhere", "d1"], salt=42)
    status = {o.capture_day: o.status for o in first.outcomes}
    assert status == {"d1": "built", "d2": "built", "d3": "skipped", "nowhere": "skipped"}
    rows = first.flows.collect()
    assert len(rows) == 4
    assert sorted((r["capture_day"], r["traffic_class"]) for r in rows) == [
        ("d1", "attack"), ("d1", "benign"), ("d1", "benign"), ("d2", "attack")
    ]
    assert {r["src_ip"] for r in rows if r["traffic_class"] == "attack"} == {"198.51.100.7"}
    assert [r["label"] for r in rows if r["label"] and r["label"].startswith(" ")] == [" Benign"]
    second = ingest(sources, pools, store, ["d1", "d2"], salt=99)
    assert {o.status for o in second.outcomes} == {"reused"}
    assert {o.draw_salt for o in second.outcomes} == {42}
    assert sorted(second.flows.collect()) == sorted(rows)


def test_only_days_to_build_are_counted(spark, tmp_path, monkeypatch):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    ingest(sources, pools, store, ["d1"], read_back=False)
    counted, count = [], FlowSources.flow_counts
    monkeypatch.setattr(FlowSources, "flow_counts", lambda self, days: counted.extend(days) or count(self, days))
    result = ingest(sources, pools, store, ["d1", "d2"], read_back=False)
    assert [o.status for o in result.outcomes] == ["reused", "built"]
    assert counted == ["d2"]


def test_forced_rebuild_replaces_whole_day(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    ingest(sources, pools, store, ["d1"], salt=42)
    benign_only = FlowSources(
        catalog=sources.catalog,
        typed=sources.typed.withColumn(
            "label", F.when(F.col("label") == "Label", F.col("label")).otherwise(F.lit("Benign"))
        ),
    )
    forced = ingest(benign_only, pools, store, ["d1", "d3"], force=True, salt=7)
    assert {o.capture_day: o.status for o in forced.outcomes} == {"d1": "rebuilt", "d3": "skipped"}
    stored = store.read(["d1"]).collect()
    assert {r["traffic_class"] for r in stored} == {"benign"} and len(stored) == 3
    current = store.stored_days()["d1"]
    assert current["draw_salt"] == 7 and current["attack_rows"] == 0


def test_unmarked_run_is_ignored(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    ingest(sources, pools, store, ["d1"], salt=42)
    # A run that wrote data but stopped before its markers.
    half = store.read(["d1"]).drop("capture_day")
    half.write.partitionBy("traffic_class").parquet(store.day_path("00000000000000000099-x", "d1"))
    assert store.stored_days()["d1"]["draw_salt"] == 42
    assert store.read(["d1"]).count() == 3


def test_csv_export_keeps_white_space(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    ingest(sources, pools, store, ["d1", "d2"], salt=42)
    report = store.export_csv(str(tmp_path / "csv"))
    assert {(r["capture_day"], r["traffic_class"]): r["rows"] for r in report} == {
        ("d1", "benign"): 2, ("d1", "attack"): 1, ("d2", "benign"): 0, ("d2", "attack"): 1
    }
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(str(tmp_path / "csv/capture_day=d1/traffic_class=attack"))
    assert [r["label"] for r in back.collect()] == [" Benign"]
    empty = spark.read.option("header", True).csv(str(tmp_path / "csv/capture_day=d2/traffic_class=benign"))
    assert empty.count() == 0 and "label" in empty.columns


def test_date_like_day_names_stay_text(spark, tmp_path):
    # Day names made up for the test; they look like dates on purpose.
    rows = [("2025-11-03", "03/11/2025 00:00:00", None, None, 80, "Benign"), ("2025-11-03", "03/11/2025 00:00:01", None, None, 22, "DoS")]
    sources, pools, store = _setup(spark, tmp_path, rows)
    sources = FlowSources(
        catalog=spark.createDataFrame([("2025-11-03", "f.csv", None, "typed")], "capture_day string, file_name string, attack_note string, source_form string"),
        typed=sources.typed,
    )
    result = ingest(sources, pools, store, ["2025-11-03"], salt=42)
    run = store.stored_days()["2025-11-03"]
    assert (run["benign_rows"], run["attack_rows"]) == (1, 1)
    assert sorted(r["traffic_class"] for r in result.flows.collect()) == ["attack", "benign"]


def test_day_names_with_signs_are_read_back(spark, tmp_path):
    # A made-up day name with characters that folder names can't hold.
    day = "day 1: a/b=50%"
    flows = spark.createDataFrame([(day, "benign", "x")], "capture_day string, traffic_class string, label string")
    store = DayStore(spark, str(tmp_path / "store"), new=True)
    assert store.write_days(flows, [day], 42) == {(day, "benign"): 1, (day, "attack"): 0}
    assert [tuple(r) for r in store.read([day]).collect()] == [(day, "benign", "x")]
    report = store.export_csv(str(tmp_path / "csv"))
    assert [spark.read.option("header", True).csv(r["path"]).count() for r in report] == [1, 0]


def test_reconciliation_shows_a_day_that_is_missing(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    ingest(sources, pools, store, ["d1"], salt=42)
    days = sources.catalog.where("source_form = 'typed'")
    rows = {r["capture_day"]: tuple(r)[1:] for r in reconcile_store(store, sources.typed, days).collect()}
    assert rows == {"d1": (3, 2, 1, True), "d2": (1, 0, 0, False)}


def test_reports_see_the_rows_of_the_store(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    stored = ingest(sources, pools, store, ["d1", "d2"], salt=42).flows
    direct = enrich_typed_days(sources, pools, 42).flows
    assert direct.columns == stored.columns and sorted(direct.collect(), key=str) == sorted(stored.collect(), key=str)


def test_samples_of_two_builds_are_equal(spark, tmp_path):
    # Flows made up for the test.
    rows = [("d1", f"01/01/2025 00:00:{i % 60:02d}", None, None, i, "Benign") for i in range(300)]
    sources, pools, store = _setup(spark, tmp_path, rows)
    picks = []
    for name in ("one", "two"):
        flows = ingest(sources, pools, DayStore(spark, str(tmp_path / name), new=True), ["d1"], positions=True).flows
        picks.append(sorted(r["dst_port"] for r in capped_sample(flows, 20).collect()))
    assert picks[0] == picks[1] and len(set(picks[0])) == 20


# -- additions and merges ---------------------------------------------------------------------------


def _flows(spark, day, ports, cls="benign"):
    return spark.createDataFrame([(day, cls, p) for p in ports], "capture_day string, traffic_class string, dst_port long")


def _ports(flows):
    return sorted(r["dst_port"] for r in flows.collect())


def test_added_flows_join_a_stored_day(spark, tmp_path):
    store = DayStore(spark, str(tmp_path), new=True)
    store.write_days(_flows(spark, "d1", range(100)), ["d1"], 42)
    store.add(_flows(spark, "d1", [100], "attack"), "stream-a-0-x", 42)
    assert _ports(store.read()) == list(range(101))
    held = store.stored_days()["d1"]
    assert (held["benign_rows"], held["attack_rows"], held["complete"]) == (100, 1, True)
    store.write_days(_flows(spark, "d1", range(5)), ["d1"], 42)  # a later build holds all that its source has
    assert _ports(store.read()) == list(range(5))


def test_a_day_with_additions_only_is_still_built(spark, tmp_path):
    sources, pools, store = _setup(spark, tmp_path, ROWS)
    added = _flows(spark, "d1", [7]).select("capture_day", "traffic_class", F.lit("late").alias("flow_ts"), "dst_port")
    store.add(added, "stream-a-0-x", 42)
    assert _ports(store.read()) == [7] and not store.stored_days()["d1"]["complete"]
    result = ingest(sources, pools, store, ["d1"], keep_added=True)
    assert [o.status for o in result.outcomes] == ["built"]
    assert _ports(result.flows) == [7, 22, 80, 80]
    assert [o.status for o in ingest(sources, pools, store, ["d1"]).outcomes] == ["reused"]


@pytest.fixture
def crumbs(spark, tmp_path):
    """A store with a build and several additions; flows made up for the test."""
    store = DayStore(spark, str(tmp_path / "crumbs"), new=True)
    store.write_days(_flows(spark, "d1", range(10)).union(_flows(spark, "d2", range(3))), ["d1", "d2"], 42)
    for n in range(4):
        store.add(_flows(spark, "d1", [n, 10 + n]), f"stream-a-{n}-x", 42)  # repeated rows count
    return store


def _files(store):
    return store.read(files=True).groupBy("capture_day").agg(F.count_distinct("_file").alias("n")).collect()


def test_merge_keeps_rows_and_readers(crumbs):
    begun = crumbs.read()
    rows = _ports(begun)
    assert crumbs.merge_files()
    assert {r["n"] for r in _files(crumbs)} == {1}
    assert _ports(crumbs.read()) == rows == _ports(begun)
    assert crumbs.merge_files() == {} and _ports(crumbs.read()) == rows
    held = crumbs.stored_days()["d1"]
    assert (held["benign_rows"], held["draw_salt"], held["complete"]) == (18, 42, True)


def test_additions_after_a_merge_are_merged_in_turn(spark, crumbs):
    crumbs.merge_files()
    crumbs.add(_flows(spark, "d1", [99]), "stream-a-9-x", 42)
    rows = _ports(crumbs.read())
    assert rows.count(99) == 1
    crumbs.merge_files()
    assert _ports(crumbs.read()) == rows and {r["n"] for r in _files(crumbs)} == {1}


def test_merge_that_stops_or_comes_too_late_changes_nothing(spark, crumbs, monkeypatch):
    rows = _ports(crumbs.read())
    with monkeypatch.context() as stopped:
        stopped.setattr(crumbs, "_complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            crumbs.merge_files()
    assert _ports(crumbs.read()) == rows
    complete = crumbs._complete

    def build_first(*merge):
        monkeypatch.undo()
        crumbs.write_days(_flows(spark, "d1", [1]), ["d1"], 7)
        crumbs.add(_flows(spark, "d2", [5]), "stream-b-0-x", 42)
        complete(*merge)

    monkeypatch.setattr(crumbs, "_complete", build_first)
    crumbs.merge_files()
    assert _ports(crumbs.read(["d1"])) == [1] and _ports(crumbs.read(["d2"])) == [0, 1, 2, 5]


def test_only_replaced_files_of_this_session_are_deleted(spark, crumbs):
    crumbs.merge_files()
    rows = _ports(crumbs.read())
    assert crumbs.remove_replaced(dt.timedelta(hours=1)) == []
    assert DayStore(spark, crumbs.root).remove_replaced(dt.timedelta(0)) == []
    gone = crumbs.remove_replaced(dt.timedelta(0))
    assert sum(p.endswith("capture_day=d1") for p in gone) == 5 and _ports(crumbs.read()) == rows
    assert crumbs.remove_replaced(dt.timedelta(0)) == []

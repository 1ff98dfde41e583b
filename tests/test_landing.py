"""Files in a landing folder: found through the catalog and the registry, skipped if missing."""

from __future__ import annotations

import pytest

from flowsmith.__main__ import main
from flowsmith.plans.capture_folder import ingest_folder
from flowsmith.sources.landing import read_landing, snapshot_path
from flowsmith.sources.store import DayStore


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Tables and a landing folder made up for the test: two days of three, one feed of two, one empty file."""
    root = tmp_path_factory.mktemp("landing")
    tables, folder = root / "tables", root / "files"

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tables}/{name}.parquet")

    days = [("d 1", "first.csv", "typed"), ("d2", "secnd.csv", "text"), ("d3", "third.csv", "typed"), ("d4", "empty.csv", "text")]
    table("capture_days", days, "capture_day string, file_name string, source_form string")
    feeds = [(1, "bad", "malicious", "https://feeds.example.net/bad.txt", True), (2, "good", "benign", "https://feeds.example.net/good.txt", True),
             (3, "off", "benign", "https://feeds.example.net/off.txt", None)]
    table("feed_registry", feeds, "feed_id long, feed_name string, kind string, location string, enabled boolean")
    table("pinned_ips", [("benign", "192.0.2.9")], "kind string, ip string")
    files = {
        "d 1/first.csv": "Dst Port,Timestamp,Tot Bytes,Label\n80,a,1.5,Benign\n80,a,1.5,Benign\n,Timestamp,,Label\n22,b,NaN,DoS\n",
        "d2/secnd.csv": "Flow ID,Dst Port,Timestamp,Label\r\nx,53,c,\r\nFlow ID,Dst Port,Timestamp,Label\r\n",
        "d4/empty.csv": "",
        "feeds.example.net/bad.txt": "# list\n198.51.100.7\n",
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(tables), str(folder)


def test_missing_and_empty_files_are_reported(spark, landing):
    tables, folder = landing
    found = read_landing(spark.read.parquet(f"{tables}/capture_days.parquet"), spark.read.parquet(f"{tables}/feed_registry.parquet"), folder)
    assert {(kind, name) for kind, name, _ in found.skipped} == {("day", "d3"), ("day", "d4"), ("feed", "good")}
    assert found.sources.forms() == {"d 1": "text", "d2": "text", "d3": "none", "d4": "none"}
    assert {r["capture_day"]: r["flows"] for r in found.sources.flow_counts(["d 1", "d2"]).collect()} == {"d 1": 3, "d2": 1}
    assert snapshot_path("s3a://b/in/", "https://h.example/a/b.txt") == "s3a://b/in/h.example/a/b.txt"


def test_flows_come_from_the_files(spark, landing, tmp_path, capsys):
    flows = ingest_folder(spark, *landing, DayStore(spark, str(tmp_path / "store")))
    assert flows.columns[:4] == ["capture_day", "traffic_class", "src_ip", "dst_ip"]
    rows = flows.select("capture_day", "traffic_class", "flow_ts", "dst_port", "tot_bytes", "label", "flow_id").collect()
    assert sorted(map(tuple, rows), key=repr) == [
        ("d 1", "attack", "b", 22, None, "DoS", None),
        ("d 1", "benign", "a", 80, 1.5, "Benign", None),
        ("d 1", "benign", "a", 80, 1.5, "Benign", None),
        ("d2", "attack", "c", 53, None, None, "x"),
    ]
    assert {r["src_ip"] for r in flows.where("traffic_class = 'attack'").collect()} == {"198.51.100.7"}
    assert "skipped day d3" in capsys.readouterr().out


def test_command_line_reads_a_landing_folder(landing, tmp_path):
    tables, folder = landing
    counts = main(["--tables", tables, "--landing", folder, "--store", str(tmp_path / "store")])
    assert (counts["days_built"], counts["attack_records"], counts["benign_records"]) == (2, 2, 2)
    assert (counts["malicious_pool_size"], counts["benign_pool_size"]) == (1, 1)

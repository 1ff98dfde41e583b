"""Stored flows follow their feeds: only unlisted addresses change, and only once."""

from __future__ import annotations

from pyspark.sql import Row

from flowsmith.operators.pools import build_pools
from flowsmith.plans.feed_updates import refresh_store
from flowsmith.sources.store import DayStore

FLOWS = "capture_day string, traffic_class string, src_ip string, dst_ip string, rate double, label string"


def _pools(spark, hostile, benign):
    # Feeds made up for the test.
    lines = [("m", i, ip) for i, ip in enumerate(hostile)] + [("b", i, ip) for i, ip in enumerate(benign)]
    registry = [(1, "m", "malicious", "x", True), (2, "b", "benign", "y", True)]
    return build_pools(
        spark.createDataFrame(lines, "feed_name string, line_no long, line string"),
        spark.createDataFrame(registry, "feed_id long, feed_name string, kind string, location string, enabled boolean"),
        spark.createDataFrame([], "kind string, ip string"),
    )


def _as_stored(flows, columns):
    return [Row(**{c: r[c] for c in columns}) for r in flows]


def test_only_unlisted_addresses_are_renewed(spark, tmp_path):
    store = DayStore(spark, str(tmp_path / "store"))
    gone = ("d1", "attack", "198.51.100.1", "192.0.2.1", float("nan"), None)
    rows = [gone] * 200 + [
        ("d1", "attack", "198.51.100.2", "10.300.0.1", float("inf"), "DoS"),  # both stay
        ("d1", "benign", "198.51.100.2", "192.0.2.2", 1.0, "Benign"),  # hostile addresses don't count for benign flows
        ("d2", "benign", "172.31.0.1", "192.0.2.2", None, "Benign"),  # both stay
        ("d2", "benign", "192.168.0.9", "192.0.2.2", None, "Benign"),
    ]
    store.write_days(spark.createDataFrame(rows, FLOWS), ["d1", "d2"], salt=1)
    before = store.read().collect()
    old_reader = store.read()
    hostile, benign = ["198.51.100.2", "198.51.100.3"], ["192.0.2.2", "192.0.2.3", "192.0.2.4"]
    pools = _pools(spark, hostile, benign)
    flows = refresh_store(store, pools).collect()

    assert sorted(map(str, ((r["capture_day"], r["traffic_class"], r["old_src_ip"], r["old_dst_ip"], r["rate"], r["label"]) for r in flows))) == sorted(map(str, rows))
    renewed = [r for r in flows if r["old_src_ip"] == "198.51.100.1"]
    # Each flow draws for itself, over the whole pool.
    assert {(r["src_ip"], r["dst_ip"]) for r in renewed} == {(s, d) for s in hostile for d in benign}
    others = {(r["old_src_ip"], r["old_dst_ip"]): (r["src_ip"], r["dst_ip"]) for r in flows if r not in renewed}
    source, target = others.pop(("198.51.100.2", "192.0.2.2"))
    assert source in benign and target == "192.0.2.2"
    assert all(old == new for old, new in others.items()) and len(others) == 3

    # The store holds what was returned; a reader that began before still finds the old version.
    assert sorted(map(str, store.read().collect())) == sorted(map(str, _as_stored(flows, old_reader.columns)))
    assert sorted(map(str, old_reader.collect())) == sorted(map(str, before))
    assert {d: len(v["runs"]) for d, v in store.stored_days().items()} == {"d1": 1, "d2": 1}

    runs = store.markers().select("run_id").distinct().count()
    again = refresh_store(store, pools).collect()
    assert all(r["old_src_ip"] == r["src_ip"] and r["old_dst_ip"] == r["dst_ip"] for r in again) and len(again) == len(rows)
    assert store.markers().select("run_id").distinct().count() == runs

    # Flows added later are renewed too, beside those that were renewed before.
    store.add(spark.createDataFrame([gone], FLOWS), "late", 1)
    changed = [r for r in refresh_store(store, _pools(spark, hostile, benign)).collect() if r["old_src_ip"] != r["src_ip"]]
    assert len(changed) == 1 and store.read().count() == len(rows) + 1
    assert store.read().where("src_ip = '198.51.100.1'").isEmpty()


def test_an_empty_store_has_nothing_to_renew(spark, tmp_path):
    assert refresh_store(DayStore(spark, str(tmp_path / "store")), _pools(spark, ["198.51.100.2"], ["192.0.2.2"])) is None

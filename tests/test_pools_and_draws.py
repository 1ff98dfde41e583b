"""Pools from feeds, distributed numbering, keyed draws and address assignment."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsmith.functions import ipv4
from flowsmith.functions.draws import private_address
from flowsmith.operators.enrich import assign_addresses, endpoint_columns
from flowsmith.operators.numbering import number_within
from flowsmith.operators.pools import build_pools, mixed_pool, private_addresses

REGISTRY = "feed_id long, feed_name string, kind string, location string, enabled boolean"


def _feeds(spark):
    # Feed names, lines and addresses are made up for the test.
    registry = spark.createDataFrame(
        [
            (1, "bad-a", "malicious", "file:/feeds/bad-a", True),
            (2, "bad-off", "malicious", "file:/feeds/bad-off", False),
            (3, "good-a", "benign", "file:/feeds/good-a", True),
            (4, "good-null", "benign", "file:/feeds/good-null", None),
            (5, "good-silent", "benign", "file:/feeds/good-silent", True),
        ],
        REGISTRY,
    )
    lines = spark.createDataFrame(
        [
            ("bad-a", 1, "# header 9.9.9.9"),
            ("bad-a", 2, "203.0.113.7"),
            ("bad-a", 3, "203.0.113.7 # again 198.51.100.9"),
            ("bad-a", 4, "  "),
            ("bad-off", 1, "198.18.0.1"),
            ("good-a", 1, "192.0.2.1/24"),
            ("good-a", 2, "203.0.113.7"),
            ("good-null", 1, "198.18.0.2"),
            ("unregistered", 1, "198.18.0.3"),
        ],
        "feed_name string, line_no long, line string",
    )
    pinned = spark.createDataFrame([("benign", "8.8.8.8"), ("benign", "8.8.8.8")], "kind string, ip string")
    return lines, registry, pinned


def test_pools_follow_feed_rules(spark):
    pools = build_pools(*_feeds(spark))
    rows = {(r["kind"], r["idx"]): r["ip"] for r in pools.table.collect()}
    assert rows == {
        ("malicious", 0): "198.51.100.9",
        ("malicious", 1): "203.0.113.7",
        ("benign", 0): "192.0.2.1",
        ("benign", 1): "203.0.113.7",
        ("benign", 2): "8.8.8.8",
    }
    assert pools.sizes == {"malicious": 2, "benign": 3}


def test_empty_kinds_fall_back(spark):
    lines, registry, _ = _feeds(spark)
    no_pins = spark.createDataFrame([], "kind string, ip string")
    pools = build_pools(lines.where(F.lit(False)), registry, no_pins)
    rows = sorted((r["kind"], r["idx"], r["ip"]) for r in pools.table.collect())
    assert rows == [("benign", 0, "8.8.8.8"), ("malicious", 0, "198.51.100.1")]


def test_ranged_numbering_equals_one_window(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).cast("string").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    ranged = number_within(df, "g", "v", "idx", rows_per_range=400)
    plain = df.withColumn("idx", (F.row_number().over(Window.partitionBy("g").orderBy("v")) - 1).cast("long"))
    assert sorted(ranged.collect()) == sorted(plain.collect())


def test_private_addresses_spread_evenly(spark):
    sizes = spark.createDataFrame([("d1", 20000), ("d2", 10000)], "capture_day string, private_slots long")
    addresses = private_addresses(sizes, salt=42)
    n = addresses.count()
    assert n == 30000
    shares = {r["block"]: r["count"] / n for r in addresses.groupBy("block").count().collect()}
    bound = 4 * math.sqrt(2 / (9 * n))
    assert set(shares) == {"10", "172", "192.168"}
    assert all(abs(s - 1 / 3) <= bound for s in shares.values())
    assert addresses.where(~ipv4.is_private(F.col("ip"))).count() == 0
    last = addresses.select(F.split("ip", r"\.")[3].cast("int").alias("o")).agg(F.avg("o")).first()[0]
    assert abs(last - 127.5) <= 4 * 74 / math.sqrt(n)


def test_private_address_is_a_function_of_its_key(spark):
    df = spark.range(100).select(F.lit("d").alias("day"), F.col("id").alias("slot"))
    one = df.select(private_address(7, F.col("day"), F.col("slot"))[1].alias("ip"))
    two = df.repartition(7).select(private_address(7, F.col("day"), F.col("slot"))[1].alias("ip"))
    assert sorted(one.collect()) == sorted(two.collect())


def _flows(spark):
    # Flows made up for the test: two identical attack rows, a benign row,
    # a row with a null label and existing addresses that must be replaced.
    rows = [
        ("d1", 1, "Bot", "1.1.1.1", "2.2.2.2"),
        ("d1", 2, "Bot", "1.1.1.1", "2.2.2.2"),
        ("d1", 3, "Benign", None, None),
        ("d2", 4, None, "", ""),
    ]
    df = spark.createDataFrame(rows, "capture_day string, _rid long, label string, src_ip string, dst_ip string")
    return df.withColumn("is_attack", ~F.lower("label").eqNullSafe("benign"))


def test_assignment_laws(spark):
    pools = build_pools(*_feeds(spark))
    flows = _flows(spark).union(
        spark.range(2000).select(
            F.lit("d1").alias("capture_day"), (F.col("id") + 100).alias("_rid"), F.lit("Benign").alias("label"),
            F.lit(None).cast("string").alias("src_ip"), F.lit(None).cast("string").alias("dst_ip"),
            F.lit(False).alias("is_attack"),
        )
    )
    sizes = spark.createDataFrame([("d1", 5), ("d2", 1)], "capture_day string, private_slots long")
    out = assign_addresses(flows, pools, sizes, salt=42)
    mixed = mixed_pool(pools, sizes, salt=42)
    malicious = [r["ip"] for r in pools.kind("malicious").collect()]
    bag = {(r["capture_day"], r["ip"]) for r in mixed.collect()}
    rows = out.collect()
    assert len(rows) == 2004
    for r in rows:
        if r["is_attack"]:
            assert r["src_ip"] in malicious
        else:
            assert (r["capture_day"], r["src_ip"]) in bag
        assert (r["capture_day"], r["dst_ip"]) in bag
    again = assign_addresses(flows.repartition(5), pools, sizes, salt=42)
    assert sorted(again.collect()) == sorted(rows)
    other = assign_addresses(flows, pools, sizes, salt=43).collect()
    assert sorted(other) != sorted(rows)


def test_endpoint_columns_first(spark):
    df = spark.createDataFrame([("d", 80, "x")], "capture_day string, dst_port long, label string")
    out = endpoint_columns(df)
    assert out.columns == ["src_ip", "dst_ip", "capture_day", "dst_port", "label"]
    assert out.first()["src_ip"] == ""

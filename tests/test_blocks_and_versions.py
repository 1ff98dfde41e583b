"""Narrowest address blocks, versions of stored days, day summaries and late flows against plain versions of them."""

from __future__ import annotations

import bisect
import datetime as dt
import ipaddress
import os
import random

import duckdb
from pyspark.sql import functions as F

from flowsmith.operators.asof import flows_by_version
from flowsmith.operators.blocks import blocks_in, narrowest_blocks
from flowsmith.operators.summaries import DaySummaries
from flowsmith.plans import profiles
from flowsmith.plans.late_flows import merge_late_flows
from flowsmith.plans.profiles import late_flow_report
from flowsmith.sources.store import DayStore

# Addresses, flows and versions in this file are made up for the tests.


def test_narrowest_block_equals_a_search_of_all(spark):
    rng = random.Random(2)
    near = [rng.randrange(1 << 32) for _ in range(6)] + [0, (1 << 32) - 1]
    number = lambda: min((1 << 32) - 1, max(0, rng.choice(near) + rng.randrange(-1 << rng.randrange(30), 1 << rng.randrange(30))))
    text = lambda n: str(ipaddress.ip_address(n))
    lines, blocks = ["0.0.0.0/0", "1.2.3.4/33", "01.2.3.4/8", "9.9.9.9-1.1.1.1", "1.2.3.4", "x 1.2.3.4/8"], [("m", 0, (1 << 32) - 1)]
    for _ in range(150):
        n, bits = number(), rng.randrange(33)
        net = ipaddress.ip_network((n, bits), strict=False)
        lines.append(f" {text(n)}/{bits}\t# 1.1.1.1/32\r")
        blocks.append(("m", int(net[0]), int(net[-1])))
        low, high = sorted((number(), number()))
        lines.append(f"{text(low)}-{text(high)}")
        blocks.append(("m", low, high))
    ips = sorted({number() for _ in range(200)})
    listed = blocks_in(spark.createDataFrame([("m", x) for x in lines], "kind string, line string"))
    assert {tuple(r) for r in listed.collect()} == set(blocks)
    addresses = spark.createDataFrame([("b", text(n)) for n in ips] + [("b", "1.2.3.400"), ("b", None), ("b", "01.2.3.4")], "kind string, ip string")
    found = {r["ip"]: (r["addresses"], r["first_ip"], r["last_ip"]) for r in narrowest_blocks(addresses, listed).collect()}
    expected = {}
    for n in ips:
        size, low, high = min((h - l + 1, l, h) for _, l, h in blocks if l <= n <= h)
        expected[text(n)] = (size, text(low), text(high))
    assert found == expected


def test_versions_as_of_landing(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    at = lambda: start + dt.timedelta(hours=rng.randrange(200))
    flows = [(f"d{rng.randrange(4)}", at()) for _ in range(800)]
    versions = [(f"d{rng.randrange(1, 5)}", run, at()) for run in range(25)]
    versions += [("d1", 90, versions[0][2]), ("d1", 91, versions[0][2])] + versions[:2]
    found = flows_by_version(
        spark.createDataFrame(flows, "capture_day string, landed_at timestamp_ntz"),
        spark.createDataFrame(versions, "capture_day string, run_id long, written_at timestamp_ntz"),
    )
    expected = []
    for day in {d for d, _ in flows}:
        known = sorted({(w, r) for d, r, w in versions if d == day})
        missed = [0] * (len(known) + 1)
        for d, landed in flows:
            if d == day:
                missed[bisect.bisect_right(known, (landed, 1 << 40))] += 1
        expected += [(day, r, w, sum(missed[: k + 1]), missed[k + 1]) for k, (w, r) in enumerate(known)]
        expected += [(day, None, None, 0, missed[0])] if missed[0] else []
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def _landed(spark, day, ports, hour=0):
    rows = [(day, dt.datetime(2025, 1, 1, hour), p, p * 10 if p % 3 else None) for p in ports]
    return spark.createDataFrame(rows, "capture_day string, landed_at timestamp_ntz, dst_port long, flow_duration long")


def test_only_changed_days_are_summarised_again(spark, tmp_path):
    summaries = DaySummaries(spark, str(tmp_path / "summaries"))
    assert summaries.spans().count() == 0
    first, second = _landed(spark, "b", range(1, 12)), _landed(spark, "a", [3, 6], hour=1)
    assert summaries.renew(first.union(second)) == ["a", "b"]
    assert summaries.renew(first) == []
    assert sorted(map(tuple, summaries.spans().collect())) == [
        ("a", "a", 2, 2, None, None), ("b", "a", 13, 11, 50.0, 110.0), ("b", "b", 11, 11, 50.0, 110.0)
    ]
    assert summaries.renew(_landed(spark, "a", [1, 2, 4], hour=1).union(first)) == ["a"]
    assert [r["flows"] for r in summaries.spans().where("first_day = 'a'").collect()] == [3]


def test_spans_are_close_to_exact_values(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    for name in ("flow_records", "capture_days"):
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    exact = {r[:2]: r[2:] for r in con.execute(profiles.DAY_SPAN_PROFILE_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profiles.day_span_profile(spark, tables).collect()}
    assert found.keys() == exact.keys()
    flows = "SELECT flow_duration AS d FROM flow_records WHERE NOT coalesce(label = 'Label' AND flow_ts = 'Timestamp', false)"
    order = [d for d, in con.execute("SELECT capture_day FROM flow_records JOIN capture_days USING (capture_day) WHERE source_form = 'typed' GROUP BY 1 ORDER BY min(landed_at), 1").fetchall()]
    for (first, last), (n, ports, median, p99) in found.items():
        assert n == exact[first, last][0] and abs(ports - exact[first, last][1]) <= 0.05 * exact[first, last][1]
        days = order[order.index(first) : order.index(last) + 1]
        for value, share in ((median, 0.5), (p99, 0.99)):
            below, upto, total = con.execute(
                f"SELECT count(*) FILTER (d < $v), count(*) FILTER (d <= $v), count(d) FROM ({flows} AND capture_day IN (SELECT unnest($days)))",
                {"v": value, "days": days},
            ).fetchone()
            assert below < upto and below - 0.01 * total <= share * total <= upto + 0.01 * total


def test_late_flows_join_their_stored_days(spark, tiny_tables, tmp_path):
    store, checkpoint = DayStore(spark, str(tmp_path / "store"), new=True), str(tmp_path / "checkpoint")
    merged = merge_late_flows(spark, tiny_tables, store, checkpoint)
    rows = sorted(map(str, merged.collect()))
    expected = {r["capture_day"]: (r["flows"], r["late_flows"]) for r in late_flow_report(spark, tiny_tables).collect()}
    counts = merged.groupBy("capture_day").agg(F.count("*"), F.count_if("late")).collect()
    assert {r[0]: (r[1], r[2]) for r in counts} == {d: n for d, n in expected.items() if n[0]}
    assert merged.where("late").count() > 0
    again = merge_late_flows(spark, tiny_tables, store, checkpoint)
    assert sorted(map(str, again.collect())) == rows

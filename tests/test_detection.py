"""Looking for attacks: changes of level, unusual flows, frequent traits."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from flowsmith.functions.labels import is_attack
from flowsmith.operators.change_points import change_points
from flowsmith.operators.outliers import unusual_flows
from flowsmith.operators.signatures import attack_signatures
from flowsmith.plans import detection


def test_levels_that_change_are_found(spark):
    start = dt.datetime(2025, 1, 1)
    steady, jump, outage, spell = ([100 + h % 3 for h in range(48)] for _ in range(4))
    jump[20:] = [300] * 28
    outage[30:] = [0] * 18
    spell[10:13] = [130] * 3  # too small a change
    levels = {80: steady, 22: jump, None: outage, 443: spell}
    # Two days lie between the first and the last 24 captured hours.
    hours = [start + dt.timedelta(hours=h if h < 24 else h + 48) for h in range(48)]
    rows = [(port, hours[h], n) for port, series in levels.items() for h, n in enumerate(series) if n]
    found = change_points(spark.createDataFrame(rows, "port long, hour timestamp_ntz, flows long"), "port").collect()
    assert {(r["port"], r["changed_at"]) for r in found} == {(22, hours[20]), (None, hours[30])}
    by_port = {r["port"]: r for r in found}
    assert by_port[22]["level_after"] == 300 and by_port[22]["score"] > 0
    assert by_port[None]["level_after"] == 0 and by_port[None]["score"] < 0


def test_no_traffic_has_no_changes(spark):
    assert change_points(spark.createDataFrame([], "port long, hour timestamp_ntz, flows long"), "port").isEmpty()


def test_flows_are_counted_once_for_all_steps(spark, tiny_tables):
    """The changes come from counts an hour, so their plan doesn't read the flows again."""
    found = detection.port_change_points(spark, tiny_tables)
    assert not [f for f in found.inputFiles() if "flow_records" in f]


def test_scores_find_attacks_and_ignore_labels(spark, small_tables):
    scored = detection.unusual_flows(spark, small_tables)
    assert scored.where("score is null or isnan(score) or score = double('infinity')").isEmpty()
    table = scored.select(is_attack("label").alias("attack"), "score").toPandas()
    ranks, attacks = table["score"].rank(), table["attack"]
    hits, rest = attacks.sum(), (~attacks).sum()
    assert (ranks[attacks].sum() - hits * (hits + 1) / 2) / (hits * rest) >= 0.6


def test_odd_flows_get_a_score(spark):
    # Figures made up for the test.
    flows = spark.createDataFrame(
        [(80, 1.0, "a", 0)] * 50 + [(80, float("nan"), "b", 0), (80, None, "c", 0), (80, 0.0, "d", 0), (None, 1e12, "e", 0), (80, float("inf"), "f", 0)],
        "dst_port long, rate double, label string, constant long",
    )
    scores = {r["label"]: r["score"] for r in unusual_flows(flows).collect()}
    assert scores["b"] == scores["c"] == scores["d"] == scores["f"] and max(scores, key=scores.get) == "e"
    renamed = {r["label"]: r["score"] for r in unusual_flows(flows.withColumn("label", F.upper("label"))).collect()}
    assert renamed == {k.upper(): v for k, v in scores.items()}
    for few in (0, 1, 3):
        assert [r["score"] for r in unusual_flows(flows.limit(few)).collect()] == [0.0] * few


def test_signatures_equal_counting_every_combination(spark, data_root):
    flows = spark.read.parquet(os.path.join(data_root, "sf0.001", "flow_records.parquet"))
    having, everywhere, totals = Counter(), Counter(), Counter()
    for r in flows.collect():
        traits = [f"{c}={r[c]}" for c in ("dst_port", "protocol") if r[c] is not None]
        traits += [f for f in ("fin", "syn", "rst", "psh", "ack") if (r[f"{f}_flag_cnt"] or 0) > 0]
        attack = r["label"].lower() if r["label"] is not None else None
        totals[attack] += 1
        for size in range(1, len(traits) + 1):
            for chosen in combinations(traits, size):
                having[attack, " ".join(chosen)] += 1
                everywhere[" ".join(chosen)] += 1
    expected = {
        (attack, pattern, n, n / totals[attack], n / everywhere[pattern])
        for (attack, pattern), n in having.items() if attack not in (None, "benign") and n * 10 >= totals[attack]
    }
    assert {tuple(r) for r in attack_signatures(flows).collect()} == expected

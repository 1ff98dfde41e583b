"""Address leakage, address embeddings and streamed alerts."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from flowsmith.operators import models
from flowsmith.operators.embeddings import address_embeddings
from flowsmith.plans.enrichment import enriched_typed_days
from flowsmith.plans.leakage import address_leakage_report
from flowsmith.streaming.alerts import alert_stream, save_detector


def test_leakage_equals_a_count_by_hand(spark, tiny_tables):
    report = {(r["capture_day"], r["endpoint"]): r for r in address_leakage_report(spark, tiny_tables).collect()}
    classes = defaultdict(lambda: defaultdict(Counter))
    for r in spark.read.parquet(f"{tiny_tables}/flow_records.parquet").collect():
        if (r["label"], r["flow_ts"]) != ("Label", "Timestamp"):
            for end in ("src_ip", "dst_ip"):
                if r[end]:
                    classes[r["capture_day"], end][r[end]][(r["label"] or "").lower() == "benign"] += 1
    assert classes and set(classes) <= set(report)
    for key, by_address in classes.items():
        got, total = report[key], sum(by_address.values(), Counter())
        assert (got["flows"], got["addresses"]) == (total.total(), len(by_address))
        assert got["majority_rate"] == max(total.values()) / total.total()
        assert got["original_rate"] == sum(max(c.values()) for c in by_address.values()) / total.total()
    assert all(0.5 <= r["majority_rate"] <= r["original_rate"] <= 1 and 0.5 <= r["enriched_rate"] <= 1 for r in report.values())


def test_every_address_gets_a_position(spark):
    # Flows made up for the test: one to itself, one without a source, one with nothing but a source.
    rows = [("a", "b", 80, 6), ("a", "b", 80, 6), ("a", "a", 22, 6), (None, "c", None, 17), ("d", None, None, None)]
    found = address_embeddings(spark.createDataFrame(rows, "src_ip string, dst_ip string, dst_port long, protocol long"), 16).collect()
    assert {r["ip"]: r["flows"] for r in found} == {"a": 3, "b": 2, "c": 1, "d": 1}
    assert all(len(r["vector"]) == 16 and np.isfinite(r["vector"]).all() and any(r["vector"]) for r in found)


def test_hostile_addresses_lie_close_together(spark, small_tables):
    flows = enriched_typed_days(spark, small_tables).flows
    hostile = {r[0] for r in flows.where("traffic_class = 'attack'").select("src_ip").distinct().collect()}
    found = address_embeddings(flows).toPandas()
    unit = np.stack(found["vector"])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    bad = found["ip"].isin(hostile).to_numpy()
    alike = unit[bad] @ unit[bad].T
    assert (alike.sum() - bad.sum()) / (bad.sum() * (bad.sum() - 1)) > (unit[bad] @ unit[~bad].T).mean() + 0.1


def test_alerts_are_right_and_never_repeated(spark, small_tables, tmp_path):
    day, landing = "Friday-14-11-2025", str(tmp_path / "landing")
    flows = spark.read.parquet(f"{small_tables}/flow_records.parquet").where("not (label <=> 'Label')")
    save_detector(flows.where(F.col("capture_day") != day), str(tmp_path / "detector"))
    halves = flows.where(F.col("capture_day") == day).randomSplit([0.5, 0.5], seed=1)
    scored = []
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{landing}/{i}")
        out = (str(tmp_path / name) for name in ("detector", "alerts", "checkpoint"))
        scored.append(alert_stream(spark, f"{landing}/*", day, *out).collect())
    assert len(scored[1]) == flows.where(F.col("capture_day") == day).count() > len(scored[0])
    attacks = [r for r in scored[1] if (r["label"] or "").lower() != "benign"]
    right = sum(r["alert"] == ((r["label"] or "").lower() != "benign") for r in scored[1])
    assert right > max(len(attacks), len(scored[1]) - len(attacks))
    assert sum(r["alert"] for r in attacks) >= len(attacks) / 2


def test_no_task_trains_on_too_many_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    dealt = models.training_rows(spark.read.parquet(str(tmp_path / "rows")))
    held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1000 and max(held) <= 200


def test_forest_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def target(i):
        computed.add(1)
        return float(i % 2)

    rows = spark.range(50).select(F.col("id").cast("double").alias("x"), target("id").alias("y"))
    found = models.train_forest(rows, ["x"], "y", F.col("x") >= 40, trees=2, depth=2)
    assert found.predictions.count() == 10 and computed.value == 50

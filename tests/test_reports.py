"""Reports, the union of days and the classifiers against counts made with pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from flowsmith.plans import enrichment, features, models


@pytest.fixture(scope="module")
def landed(small_tables) -> pd.DataFrame:
    flows = pd.read_parquet(f"{small_tables}/flow_records.parquet", columns=["capture_day", "flow_ts", "label", "landed_at"])
    return flows[~((flows["label"] == "Label") & (flows["flow_ts"] == "Timestamp"))]


@pytest.fixture(scope="module")
def enriched(spark, small_tables) -> pd.DataFrame:
    flows = enrichment.enriched_typed_days(spark, small_tables).flows
    return flows.select("capture_day", "traffic_class", "src_ip", "dst_ip").toPandas()


def test_top_sources_are_those_with_most_flows(spark, small_tables, enriched):
    attacks = enriched[enriched["traffic_class"] == "attack"].groupby(["capture_day", "src_ip"]).size().reset_index(name="flows")
    ordered = attacks.sort_values(["capture_day", "flows", "src_ip"], ascending=[True, False, True])
    expected = [tuple(r) for r in ordered.groupby("capture_day").head(10).itertuples(index=False)]
    got = enrichment.top_attack_sources(spark, small_tables).orderBy("capture_day", "rank").collect()
    assert [(r["capture_day"], r["src_ip"], r["flows"]) for r in got] == expected


def test_approximate_endpoints_are_close(spark, small_tables, enriched):
    exact = enriched.groupby(["capture_day", "traffic_class"]).agg(
        flows=("src_ip", "size"), src=("src_ip", "nunique"), dst=("dst_ip", "nunique")
    )
    got = enrichment.approx_distinct_endpoints(spark, small_tables).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[(r["capture_day"], r["traffic_class"])]
        assert r["flows"] == e["flows"]
        assert abs(r["approx_src"] - e["src"]) <= 0.05 * e["src"] + 1
        assert abs(r["approx_dst"] - e["dst"]) <= 0.05 * e["dst"] + 1


def test_features_of_a_sample_below_the_table_size(spark, small_tables):
    flows = enrichment.enriched_typed_days(spark, small_tables, positions=True).flows
    first, second = (features.preprocess_sample(flows, 70).toPandas() for _ in range(2))
    assert len(first) == 70
    columns = list(first.columns)
    pd.testing.assert_frame_equal(
        first.sort_values(columns, ignore_index=True), second.sort_values(columns, ignore_index=True), rtol=1e-6
    )


def test_attack_names_are_learned(spark, small_tables, landed):
    names = landed["label"].dropna().str.strip().str.lower()
    attacks = names[~names.isin(["", "benign"])].value_counts()
    got = {r["attack_name"]: r for r in models.attack_type_classifier(spark, small_tables).collect()}
    assert {n: r["train_rows"] + r["test_rows"] for n, r in got.items()} == attacks.to_dict()
    assert next(iter(got.values()))["accuracy"] > attacks.max() / attacks.sum()

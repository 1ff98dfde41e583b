"""Laws of the enrichment, preprocessing and reports on a real table set."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowsmith.functions.labels import drop_header_residue
from flowsmith.plans import enrichment, features, profiles
from flowsmith.plans.ingest import ingest, load_pools, load_sources, typed_days
from flowsmith.session import work_dir
from flowsmith.sources.store import DayStore
from flowsmith.sources.tables import read_flow_records


def test_ingest_preserves_rows_and_pools(spark, small_tables):
    sources = load_sources(spark, small_tables)
    pools = load_pools(spark, small_tables)
    store = DayStore(spark, work_dir(spark, "test-store"))
    result = ingest(sources, pools, store, typed_days(sources))
    flows = result.flows
    landed = drop_header_residue(read_flow_records(spark, small_tables))
    per_day = {r["capture_day"]: r["count"] for r in landed.groupBy("capture_day").count().collect()}
    assert {r["capture_day"]: r["count"] for r in flows.groupBy("capture_day").count().collect()} == per_day
    malicious = pools.kind("malicious").select(F.col("ip").alias("src_ip"))
    attacks = flows.where(F.col("traffic_class") == "attack")
    assert attacks.join(malicious, "src_ip", "left_anti").count() == 0
    # Columns other than the addresses are copied unchanged.
    kept = [c for c in landed.columns if c not in ("src_ip", "dst_ip")]
    assert landed.select(*kept).exceptAll(flows.select(*kept)).count() == 0
    assert flows.select(*kept).exceptAll(landed.select(*kept)).count() == 0


def test_audit_and_shares(spark, small_tables):
    audit = enrichment.endpoint_audit(spark, small_tables).collect()
    assert all(r["rows"] == r["src_ok"] == r["dst_ok"] for r in audit)
    blocks = enrichment.private_block_share(spark, small_tables).collect()
    n = sum(r["endpoints"] for r in blocks)
    assert all(abs(r["share"] - 1 / 3) <= 4 * math.sqrt(2 / (9 * n)) for r in blocks)
    for r in enrichment.mixed_draw_public_share(spark, small_tables).collect():
        e = r["expected_share"]
        assert abs(r["public_share"] - e) <= 4 * math.sqrt(e * (1 - e) / r["mixed_draws"])


def test_preprocessed_features_are_scaled(spark, small_tables):
    checks = features.scale_report(features.preprocess_flows(spark, small_tables)).collect()
    assert checks and all(r["scaled"] for r in checks)
    dropped = {r["column_name"] for r in features.fit_preprocessor(spark, small_tables).collect() if r["action"] == "dropped"}
    assert dropped == {"bwd_psh_flags", "bwd_urg_flags", "fwd_byts_b_avg"}


def test_approximations_within_bounds(spark, small_tables):
    exact = {r["column_name"]: r["n_distinct"] for r in profiles.column_cardinality(spark, small_tables).collect()}
    for r in profiles.approx_column_cardinality(spark, small_tables).collect():
        e = exact[r["column_name"]]
        if e < 20:
            assert r["approx_distinct"] == e
        else:
            assert abs(r["approx_distinct"] - e) <= 0.05 * e
    flows = drop_header_residue(read_flow_records(spark, small_tables))
    for r in profiles.approx_feature_quantiles(spark, small_tables).collect():
        if r["n"] == 0:
            continue
        c = F.col(r["column_name"]).cast("double")
        finite = flows.where(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.99, "q99")):
            below = finite.where(c < r[name]).count()
            at_most = finite.where(c <= r[name]).count()
            target = p * r["n"]
            assert below - 0.01 * r["n"] - 1 <= target <= at_most + 0.01 * r["n"] + 1


def test_row_keys_are_distinct(spark, small_tables):
    keyed = profiles.flow_row_identity(spark, small_tables)
    assert keyed.select("row_key").distinct().count() == keyed.count()

"""Bringing stored flows up to date with new feed snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.draws import uniform_index
from flowsmith.functions.ipv4 import in_private_block
from flowsmith.functions.labels import ATTACK
from flowsmith.operators.enrich import ENDPOINTS
from flowsmith.operators.pools import AddressPools
from flowsmith.plans.ingest import DEFAULT_SALT
from flowsmith.session import col, lookup_side
from flowsmith.sources.store import DayStore
from flowsmith.sources.tables import ROW_FILE, ROW_ID, ROW_POS


def replace_unlisted(flows: DataFrame, pools: AddressPools, row_key: Column, salt: int = DEFAULT_SALT) -> DataFrame:
    """Replace addresses that ``pools`` no longer hold, each by a draw of its own; all others stay.

    An attack's source must be in the malicious pool, any other address in the benign pool unless it is private. The draw is
    uniform over the pool that the address was missing from. ``row_key`` tells flows apart. Adds the
    addresses before as ``old_src_ip`` and ``old_dst_ip``.
    """
    total = pools.malicious_size + pools.benign_size
    listed = lookup_side(pools.table.select(F.col("kind").alias("_kind"), F.col("ip").alias("_old"), F.lit(True).alias("_listed")), total)
    numbered = lookup_side(pools.table.select(F.col("kind").alias("_from"), F.col("idx").alias("_draw"), F.col("ip").alias("_new")), total)
    out = flows
    for name in ENDPOINTS:
        hostile = (F.col("traffic_class") == ATTACK) if name == "src_ip" else F.lit(False)
        kind = F.when(hostile, "malicious").otherwise("benign")
        size = F.when(hostile, pools.malicious_size).otherwise(pools.benign_size)
        judged = out.withColumn("_old", col(name)).withColumn("_kind", kind).join(listed, ["_kind", "_old"], "left")
        kept = F.col("_listed").isNotNull() | (~hostile & in_private_block(F.col("_old")))
        # A kept address looks for no pool's entry, but its draw spreads the rows of a shuffle join.
        drawn = judged.withColumn("_from", F.when(kept, "none").otherwise(F.col("_kind"))).withColumn(
            "_draw", uniform_index(salt, f"renew-{name}", size, row_key)
        )
        renewed = F.when(F.col("_from") == "none", F.col("_old")).otherwise(F.col("_new"))
        out = drawn.join(numbered, ["_from", "_draw"], "left").withColumn(f"old_{name}", F.col("_old")).withColumn(name, renewed).drop(
            "_old", "_kind", "_listed", "_from", "_draw", "_new"
        )
    return out


def refresh_store(store: DayStore, pools: AddressPools, salt: int = DEFAULT_SALT) -> DataFrame | None:
    """Renew the addresses of stored flows that the new ``pools`` no longer hold; None for an empty store.

    Only days with such addresses are written again. Each keeps its old version readable until the new one is complete. Flows
    added meanwhile stay, and so a later call finds and renews theirs. A call that stopped half-way is simply repeated, and one
    more call with the same pools writes nothing. Returns every stored flow with its addresses before and after.
    """
    stored = store.stored_days()
    flows = store.read(positions=True, stored=stored)
    if flows is None:
        return None
    data = [c for c in flows.columns if c not in ("capture_day", "traffic_class", *ENDPOINTS, ROW_FILE, ROW_POS, ROW_ID)]
    renewed = replace_unlisted(flows, pools, F.xxhash64(ROW_FILE, ROW_POS), salt)
    changed = ~F.col("src_ip").eqNullSafe(F.col("old_src_ip")) | ~F.col("dst_ip").eqNullSafe(F.col("old_dst_ip"))
    days = [r["capture_day"] for r in renewed.where(changed).select("capture_day").distinct().collect()]
    if days:
        rows = renewed.where(F.col("capture_day").isin(*days))
        store.rewrite(rows.select("capture_day", "traffic_class", *ENDPOINTS, *map(col, data)), days, stored)
    return renewed.select("capture_day", "traffic_class", "old_src_ip", "old_dst_ip", *ENDPOINTS, *map(col, data))

"""Flow classification and source/destination address assignment.

Assignment rules:

=========  ====================  ==================
class      src_ip                dst_ip
=========  ====================  ==================
attack     malicious pool        day's mixed pool
benign     day's mixed pool      day's mixed pool
=========  ====================  ==================

Each draw is uniform with replacement and independent of the others. A draw
is an index into the pool, taken from a keyed hash of (salt, purpose, day,
row id); the benign part of the mixed pool is looked up by index with a join,
the private part is computed from the index directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.draws import private_address, uniform_index
from flowsmith.functions.labels import is_attack, traffic_class
from flowsmith.operators.pools import AddressPools
from flowsmith.session import col, lookup_side

ENDPOINTS = ("src_ip", "dst_ip")


def flag_attacks(df: DataFrame, label: str = "label", out: str = "is_attack") -> DataFrame:
    """Add a never-null attack flag; with no label column every flow is benign."""
    return df.withColumn(out, is_attack(label if label in df.columns else None))


def with_traffic_class(df: DataFrame, label: str = "label", out: str = "traffic_class") -> DataFrame:
    return df.withColumn(out, traffic_class(is_attack(label if label in df.columns else None)))


def endpoint_columns(df: DataFrame, present: dict[str, bool] | None = None) -> DataFrame:
    """Put src_ip and dst_ip first, other columns after in their order.

    A missing endpoint column is added as the empty string. ``present`` may
    name, per endpoint, a boolean column that says whether the row's source
    carried the column; where false the value becomes ''.
    """
    out = df
    for name in ENDPOINTS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(""))
        elif present and name in present:
            out = out.withColumn(name, F.when(F.col(present[name]), col(name)).otherwise(F.lit("")))
    rest = [c for c in out.columns if c not in ENDPOINTS]
    return out.select(*[col(c) for c in (*ENDPOINTS, *rest)])


def assign_addresses(
    flows: DataFrame,
    pools: AddressPools,
    day_sizes: DataFrame | dict[str, int] | int,
    salt=42,
    row_id: str = "_rid",
    attack_col: str = "is_attack",
    attack_sources: bool = True,
    mixed_endpoints: bool = True,
    uses: int = 1,
) -> DataFrame:
    """Replace src_ip / dst_ip by draws from the pools.

    ``flows`` needs capture_day, the attack flag ``attack_col`` and a row id;
    ``day_sizes`` gives (capture_day, private_slots) for every day present
    (a DataFrame, or a day -> slots map), or one slot count for every day
    (as when days arrive as a stream).
    ``attack_sources`` draws attack src_ip from the malicious pool (an empty
    pool leaves the old value); ``mixed_endpoints`` draws every dst_ip and
    benign src_ip from the day's mixed pool. Other columns are untouched.
    ``uses`` tells how often pools of this size will be looked up, see ``lookup_side``.
    """
    m, g = pools.malicious_size, pools.benign_size
    if isinstance(day_sizes, int):
        sized = flows.withColumn("_p", F.lit(day_sizes).cast("long"))
    elif isinstance(day_sizes, dict):
        # Catalog-sized: one entry per day, looked up without a join.
        slots = F.create_map(*[x for d, n in sorted(day_sizes.items()) for x in (F.lit(d), F.lit(int(n)).cast("long"))])
        sized = flows.withColumn("_p", slots[F.col("capture_day")] if day_sizes else F.lit(0).cast("long"))
    else:
        n_days = day_sizes.count()
        sized = flows.join(
            lookup_side(day_sizes.select("capture_day", F.col("private_slots").alias("_p")), n_days),
            "capture_day",
            "left",
        )
    day, rid = F.col("capture_day"), F.col(row_id)
    attack = F.col(attack_col)
    mixed_n = F.lit(g) + F.coalesce(F.col("_p"), F.lit(0))
    src_draw = F.when(attack, uniform_index(salt, "src", F.lit(m), day, rid)).otherwise(
        uniform_index(salt, "src", mixed_n, day, rid)
    )
    dst_draw = uniform_index(salt, "dst", mixed_n, day, rid)
    sized = sized.withColumn("_sd", src_draw).withColumn("_dd", dst_draw)

    # Lookup keys. A draw that needs no lookup gets kind 'private' (absent
    # from the pool table) and keeps its spread-out index, so even a shuffle
    # join sees no hot null key.
    src_kind = F.when(attack, F.lit("malicious")).when(F.col("_sd") < g, F.lit("benign")).otherwise(F.lit("private"))
    dst_kind = F.when(F.col("_dd") < g, F.lit("benign")).otherwise(F.lit("private"))
    sized = sized.withColumn("_sk", src_kind).withColumn("_dk", dst_kind)

    pool_rows = m + g
    table = pools.table
    src_pool = lookup_side(
        table.select(F.col("kind").alias("_sk"), F.col("idx").alias("_sd"), F.col("ip").alias("_sip")), pool_rows, uses=uses
    )
    dst_pool = lookup_side(
        table.where(F.col("kind") == "benign").select(
            F.col("kind").alias("_dk"), F.col("idx").alias("_dd"), F.col("ip").alias("_dip")
        ),
        g,
        uses=uses,
    )
    joined = sized.join(src_pool, ["_sk", "_sd"], "left").join(dst_pool, ["_dk", "_dd"], "left")

    _, src_private = private_address(salt, day, F.col("_sd") - F.lit(g))
    _, dst_private = private_address(salt, day, F.col("_dd") - F.lit(g))
    old_src = col("src_ip") if "src_ip" in flows.columns else F.lit("")
    old_dst = col("dst_ip") if "dst_ip" in flows.columns else F.lit("")
    attack_src = F.coalesce(F.col("_sip"), old_src) if attack_sources else old_src
    benign_src = F.coalesce(F.col("_sip"), src_private) if mixed_endpoints else old_src
    new_src = F.when(attack, attack_src).otherwise(benign_src)
    new_dst = F.coalesce(F.col("_dip"), dst_private) if mixed_endpoints else old_dst

    out_cols = list(flows.columns)
    for name in ENDPOINTS:
        if name not in out_cols:
            out_cols.append(name)
    result = joined.withColumn("_new_src", new_src).withColumn("_new_dst", new_dst)
    return result.select(
        *[
            F.col("_new_src").alias("src_ip") if c == "src_ip"
            else F.col("_new_dst").alias("dst_ip") if c == "dst_ip"
            else col(c)
            for c in out_cols
        ]
    )

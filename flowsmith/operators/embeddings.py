"""Address embeddings from the company that addresses keep, by random indexing.

Every token of a flow (address, port, protocol) has a fixed random direction,
taken from the bits of its hash. The position of an address is the mean direction
of the tokens it is seen with, less that of all flows: what it has in common
with every other address tells nothing. Sums add up in any order, so one aggregate
learns all positions, however many addresses there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWN_SHARE = 0.01  # of an address's own direction, so that no position is zero


def directions(token: Column, size: int) -> list[Column]:
    """Signs from the bits of a token's hash; a missing token has no direction."""
    return [F.when(token.isNull(), 0).otherwise(1 - 2 * F.shiftright(token, i).bitwiseAND(F.lit(1))) for i in range(size)]


def address_embeddings(flows: DataFrame, size: int = 32) -> DataFrame:
    """``(ip, flows, vector)`` of every address in ``src_ip`` or ``dst_ip``; ``size`` is 64 at most.

    Also reads ``dst_port`` and ``protocol``. A flow from an address to itself counts once.
    """

    def token(kind: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.xxhash64(F.lit(kind), value))

    around = [token("port", F.col("dst_port")), token("protocol", F.col("protocol"))]
    ends = F.array(
        F.struct(F.col("src_ip").alias("ip"), F.col("dst_ip").alias("other")),
        F.struct(F.col("dst_ip").alias("ip"), F.when(~F.col("src_ip").eqNullSafe(F.col("dst_ip")), F.col("src_ip")).alias("other")),
    )
    seen = (
        flows.select(F.explode(ends).alias("end"), around[0].alias("port"), around[1].alias("protocol"))
        .where("end.ip is not null and not (end.ip <=> end.other)")
        .select("end.ip", token("ip", F.col("end.other")).alias("other"), "port", "protocol")
    )
    together = [sum(d) for d in zip(*[directions(F.col(t), size) for t in ("other", "port", "protocol")])]
    sums = seen.groupBy("ip").agg(F.count("*").alias("flows"), F.array(*[F.sum(s) for s in together]).alias("sums"))
    usual = sums.agg(F.array(*[F.sum(F.col("sums")[i]) / F.sum("flows") for i in range(size)]).alias("usual"))
    own = directions(token("ip", F.col("ip")), size)
    position = [F.col("sums")[i] / F.col("flows") - F.col("usual")[i] + OWN_SHARE * own[i] for i in range(size)]
    return sums.join(F.broadcast(usual)).select("ip", "flows", F.array(*position).alias("vector"))

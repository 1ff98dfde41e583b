"""Address pools built from IP feeds, and the per-day mixed pool.

The malicious pool feeds attack sources; the benign pool plus generated
private addresses (the day's *mixed pool*) feeds every other endpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions import ipv4
from flowsmith.functions.draws import private_address
from flowsmith.operators.numbering import number_within
from flowsmith import session
from flowsmith.sources.feeds import feed_scan

KINDS = ("malicious", "benign")

# Private addresses per day in the mixed pool: the day's flow count, capped.
PRIVATE_PER_DAY_CAP = 10_000


def drop_skipped_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Remove blank lines and comment lines, keeping every other line verbatim."""
    return lines.where(~ipv4.is_skipped_line(F.col(line)))


def extract_ipv4(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per dotted-quad match in ``text``: ``keep`` columns, match_no, ip.

    Works on any text column; the whole text is scanned, however long.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text]
    return df.select(*keep, F.posexplode(ipv4.extract_all(F.col(text))).alias("match_no", "ip")).withColumn(
        "match_no", F.col("match_no").cast("long")
    )


def counted_lines(feed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Non-skipped lines of enabled feeds (kind, feed_name, line_no, line)."""
    return drop_skipped_lines(feed_scan(feed_lines, registry))


def feed_addresses(feed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every address sighting in counted lines: kind, feed_name, line_no, match_no, ip."""
    return extract_ipv4(counted_lines(feed_lines, registry), "line", ["kind", "feed_name", "line_no"])


@dataclass
class AddressPools:
    """Both pools as one table (kind, idx, ip) with the size of each kind."""

    table: DataFrame
    sizes: dict[str, int]

    @property
    def malicious_size(self) -> int:
        return self.sizes.get("malicious", 0)

    @property
    def benign_size(self) -> int:
        return self.sizes.get("benign", 0)

    def kind(self, kind: str) -> DataFrame:
        return self.table.where(F.col("kind") == kind)


def pool_members(feed_lines: DataFrame, registry: DataFrame, pinned: DataFrame) -> DataFrame:
    """Distinct (kind, ip): addresses of counted feed lines plus pinned addresses, verbatim."""
    found = feed_addresses(feed_lines, registry).select("kind", "ip")
    return found.unionByName(pinned.select("kind", "ip")).where(F.col("kind").isin(*KINDS)).distinct()


def build_pools(
    feed_lines: DataFrame, registry: DataFrame, pinned: DataFrame, materialize: bool = True
) -> AddressPools:
    """Number each kind's addresses 0..n-1 in code-point order.

    A kind left with no address at all gets its single fallback address.
    With ``materialize`` the distinct members and the numbered table are
    written to the shared folder: every later draw joins against the
    table, so it is computed once and survives the loss of an executor.
    """
    spark = feed_lines.sparkSession
    members = pool_members(feed_lines, registry, pinned)
    if materialize:
        members = session.materialize(members, "pool-members")
    sizes = {r["kind"]: r["count"] for r in members.groupBy("kind").count().collect()}
    missing = [(k, ip) for k, ip in ipv4.FALLBACK_ADDRESS.items() if not sizes.get(k)]
    if missing:
        members = members.unionByName(spark.createDataFrame(missing, "kind string, ip string"))
        sizes.update({k: 1 for k, _ in missing})
    numbered = number_within(members, "kind", "ip", "idx", total=sum(sizes.values())).select("kind", "idx", "ip")
    if materialize:
        numbered = session.materialize(numbered, "pools")
    return AddressPools(numbered, sizes)


def private_addresses(day_sizes: DataFrame, salt=42) -> DataFrame:
    """The generated private addresses of each day: capture_day, slot, block, ip.

    ``day_sizes`` holds (capture_day, private_slots); slot runs 0..n-1.
    """
    slots = day_sizes.select(
        "capture_day", F.explode(F.sequence(F.lit(0).cast("long"), F.col("private_slots") - 1)).alias("slot")
    ).where(F.col("private_slots") > 0)
    block, ip = private_address(salt, F.col("capture_day"), F.col("slot"))
    return slots.select("capture_day", "slot", block.alias("block"), ip.alias("ip"))


def mixed_pool(pools: AddressPools, day_sizes: DataFrame, salt=42) -> DataFrame:
    """Per day, the benign pool (idx 0..G-1) then the private slots (idx G..G+P-1).

    A bag: a repeated private address is listed once per slot.
    Columns: capture_day, idx, ip, origin.
    """
    g = pools.benign_size
    days = [r["capture_day"] for r in day_sizes.select("capture_day").collect()]
    benign = pools.kind("benign").select(
        F.explode(F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<string>")).alias(
            "capture_day"
        ),
        "idx",
        "ip",
        F.lit("benign").alias("origin"),
    )
    private = private_addresses(day_sizes, salt).select(
        "capture_day", (F.col("slot") + F.lit(g)).alias("idx"), "ip", F.lit("private").alias("origin")
    )
    return benign.unionByName(private)


def private_slot_counts(flow_counts: DataFrame, cap: int | None = PRIVATE_PER_DAY_CAP) -> DataFrame:
    """(capture_day, flows) -> (capture_day, flows, private_slots) with slots = min(cap, flows)."""
    slots = F.col("flows") if cap is None else F.least(F.col("flows"), F.lit(cap))
    return flow_counts.withColumn("private_slots", slots.cast("long"))


"""Even shards from indivisible groups, by best-fit-decreasing bin packing.

Equal texts form a group that stays in one shard. Groups enter the shard with
the tightest remaining capacity that holds them, largest first; a balanced
tree keeps the shards by remaining capacity. Spark sums the sizes. The packing
itself sees a bounded number of items: groups over a small share of the data
by themselves, and all others bundled by hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.session import materialize

ITEMS = 1 << 15  # bundles of small groups, and the most groups that are packed one by one
PARTS = 64  # pieces of a group that no shard could hold
ROWS_PER_RUN = 50_000  # rows numbered together


class CapacityTree:
    """Bins by remaining capacity, in a treap: a search tree balanced by pseudo-random priorities."""

    def __init__(self):
        self.root = None

    def add(self, room: int, bin_id: int) -> None:
        key = (room, bin_id)
        low, high = self._split(self.root, key)
        node = [key, (bin_id * 2654435761 + room * 40503) & 0xFFFFFFFF, None, None]
        self.root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still holds ``size``."""
        node, best = self.root, None
        while node:
            if node[0][0] >= size:
                node, best = node[2], node[0]
            else:
                node = node[3]
        if best:
            low, rest = self._split(self.root, best)
            _, high = self._split(rest, (best[0], best[1] + 1))
            self.root = self._join(low, high)
        return best

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if not node:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            node[3] = low
            return node, high
        low, high = self._split(node[2], key)
        node[2] = high
        return low, node

    def _join(self, low, high):
        if not low or not high:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def best_fit_decreasing(sizes: list[int], capacity: int, most_bins: int | None = None) -> list[int] | None:
    """Bin of each item, with as few bins of ``capacity`` as the method needs; None if ``most_bins`` don't do."""
    tree, bins, placed = CapacityTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if not found:
            if sizes[i] > capacity or bins == most_bins:
                return None
            found, bins = (capacity, bins), bins + 1
        placed[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return placed


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing at nearly the least capacity for which ``shards`` bins do."""
    fair, slack = math.ceil(sum(sizes) / shards), min((s for s in sizes if s), default=0)
    while (placed := best_fit_decreasing(sizes, fair + slack, shards)) is None:
        slack = slack * 3 // 2 + 1
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Divide documents into ``shards`` shards of nearly equal bytes, equal texts together.

    A document's size is its UTF-8 length plus 1 for the separator. Returns
    ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in the shard).
    A null text has size 1 and belongs with the empty ones. A group larger
    than a fair share fits no shard and is split into parts. Repeated rows
    take a slot each, and so do rows without an id. No rows give no shards.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            docs[id_col].alias("id"),
            # Rows without an id are told apart by their place, so that they spread like the others.
            F.when(docs[id_col].isNull(), F.monotonically_increasing_id()).alias("place"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            # Texts of equal hash stay together; a collision only joins two groups.
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-sizes",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    fair, small = total / shards, total / ITEMS
    part = F.pmod(F.xxhash64("id", "place", F.lit(1)), F.lit(PARTS)).cast("int")
    bundle = F.pmod("text_hash", F.lit(ITEMS)).cast("int")

    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    single = F.when(F.col("size") >= small, F.col("text_hash"))
    items = [
        (r["single"], r["bundle"], None, r["size"])
        for r in groups.select(single.alias("single"), F.when(single.isNull(), bundle).alias("bundle"), "size")
        .groupBy("single", "bundle")
        .agg(F.sum("size").alias("size"))
        .collect()  # at most 2 * ITEMS rows
    ]
    too_large = [i[0] for i in items if i[0] is not None and i[3] > fair]  # fewer than ``shards``
    if too_large:
        parts = rows.where(F.col("text_hash").isin(too_large)).groupBy("text_hash", part.alias("part"))
        items = [i for i in items if i[0] not in set(too_large)] + [
            (r["text_hash"], None, r["part"], r["size"]) for r in parts.agg(F.sum("size").alias("size")).collect()
        ]
    items.sort(key=lambda i: (-i[3], i[0] or 0, i[1] or 0, i[2] or 0))
    placed = [(*i[:3], s) for i, s in zip(items, pack_into([i[3] for i in items], shards))]

    def lookup(chosen: list[tuple], schema: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(chosen, schema))  # bounded by ITEMS

    by_group = lookup([(g, p, s) for g, b, p, s in placed if b is None], "text_hash long, part int, group_shard int")
    by_bundle = lookup([(b, s) for _, b, _, s in placed if b is not None], "bundle int, bundle_shard int")
    chosen = (
        rows.withColumns({"row_part": F.when(F.col("text_hash").isin(too_large), part), "bundle": bundle})
        .join(by_group.withColumnRenamed("text_hash", "g"), F.expr("text_hash = g and row_part <=> part"), "left")
        .join(by_bundle, "bundle", "left")
        .withColumn("shard", F.coalesce("group_shard", "bundle_shard"))
        .select("id", "place", "size", "text_crc32", "shard")
    )
    return numbered(chosen, math.ceil(count / ROWS_PER_RUN)).withColumnRenamed("id", id_col)


def numbered(rows: DataFrame, runs: int) -> DataFrame:
    """Add ``slot``: number the rows of a shard in runs by hash, then add the sizes of the runs before."""
    rows = rows.withColumn("run", F.pmod(F.xxhash64("id", "place"), F.lit(max(1, runs))))
    sizes = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "place", "text_crc32"))
    return (
        rows.withColumn("in_run", in_run)
        .join(starts, ["shard", "run"])
        .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("in_run") - 1).cast("long").alias("slot"))
    )

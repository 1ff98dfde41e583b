"""Near-duplicates by SimHash: all fingerprints compared exactly, tile by tile.

Fingerprints are tiled by the number of bits set in each quarter. Two that
differ in at most r bits have bit counts that differ by at most r in all, so
only tiles within that distance are compared, with numpy's exclusive-or and
bit counts. Equal fingerprints are compared once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.components import connected_components
from flowsmith.llm.hot_keys import join_hot
from flowsmith.llm.texts import map_texts
from flowsmith.session import materialize

SEED = 42
QUARTERS = 4
TILE = 8192  # fingerprints held while others pass by
CHUNK = 1 << 16  # shingles hashed together


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles: a bit is set if over half of their hashes have it.

    Words end at ASCII white space, and A-Z count as a-z. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    hash64 = xxhash.xxh64_intdigest
    for at in range(0, count, CHUNK):
        to = min(count, at + CHUNK)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1 : to + width - 1].tolist())
        hashes = np.array([hash64(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, fingerprint long)`` of every row; null texts count as empty."""

    def hashed(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return map_texts(docs, hashed, {"fingerprint": "long"}, id_col, text_col).withColumnRenamed(id_col, "id")


def tile_steps(radius: int) -> list[tuple[int, ...]]:
    """Steps from a tile to those that it is compared with: itself, and one of each pair of opposite steps."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def _tile_of(counts: list[Column]) -> Column:
    base = 64 // QUARTERS + 1
    return sum(c * base**i for i, c in enumerate(counts)).cast("int")


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` that join all fingerprints within ``radius`` bits, with no pair that the others imply in a tile."""
    width = 64 // QUARTERS
    quarter = [
        F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << width) - 1))) for i in range(QUARTERS)
    ]
    home = prints.select("fingerprint", *[q.alias(f"q{i}") for i, q in enumerate(quarter)])
    home = home.withColumn("tile", _tile_of([F.col(f"q{i}") for i in range(QUARTERS)]))
    # At most (64 / QUARTERS + 1) ** QUARTERS tiles; each is cut into parts of about TILE fingerprints.
    tiles = home.groupBy("tile").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    tiles = F.broadcast(materialize(tiles, "tiles"))

    def moved(step: tuple[int, ...]) -> Column:
        counts = [F.col(f"q{i}") + d for i, d in enumerate(step)]
        inside = F.lit(True)
        for c, d in zip(counts, step):
            inside = inside & c.between(0, width) if d else inside
        return F.when(inside, _tile_of(counts))

    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    at_home = home.join(tiles, "tile").select("tile", part.alias("part"), F.lit(0).alias("visits"), "fingerprint")
    # A tile's other parts and the tiles around it are visited.
    near = home.select(F.explode(F.array_compact(F.array(*[moved(s) for s in tile_steps(radius)]))).alias("to"), "tile", "fingerprint")
    visits = (
        near.join(tiles.withColumnRenamed("tile", "to"), "to")
        .where("to <> tile or parts > 1")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where((F.col("to") != F.col("tile")) | (F.col("part") > part))
        .select(F.col("to").alias("tile"), "part", F.lit(1).alias("visits"), "fingerprint")
    )
    dealt = at_home.union(visits).repartition("tile", "part").sortWithinPartitions("tile", "part", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, np.empty(0, np.uint64)
        for batch in batches:
            tile, part, visiting = (batch.column(i).to_numpy() for i in range(3))
            prints = batch.column(3).to_numpy().view(np.uint64)
            keys = (tile.astype(np.int64) << 32 | part) << 1 | visiting
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            a: list[np.ndarray] = []
            b: list[np.ndarray] = []
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                own, new = keys[i] >> 1, prints[i:j]
                if own != key:
                    key, held = own, np.empty(0, np.uint64)
                if not keys[i] & 1:
                    held = np.concatenate((held, new))
                for x, y in near_pairs(new, held, radius):
                    a.append(x)
                    b.append(y)
            if a:
                a, b = forest(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def near_pairs(new: np.ndarray, held: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different fingerprints of the two sets within ``radius`` bits, some rows at a time."""
    rows = max(1, (1 << 20) // max(1, len(held)))
    for i in range(0, len(new), rows):
        some = new[i : i + rows]
        apart = some[:, None] ^ held[None, :]
        x, y = np.nonzero((np.bitwise_count(apart) <= radius) & (apart != 0))
        if len(x):
            yield some[x], held[y]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As many of the pairs as connect the same nodes, without cycles."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        if (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append(i)
    return a[kept], b[kept]


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHashes are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long, 64 bits) and
    ``component``, the smallest id reachable over links, the row's own included.
    Null, empty and blank texts have fingerprint 0 and are linked like any
    others. Repeated rows give repeated rows of one component.
    """
    prints = materialize(with_fingerprint(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = connected_components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    # Each side of the joins below is read several times: written first, their plans don't multiply.
    linked = materialize(distinct.join(groups, "fingerprint"), "linked-fingerprints")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component"), F.count("*").alias("n"))
    components = join_hot(linked.select("fingerprint", "root"), firsts, "root", distinct.count()).select("fingerprint", "component")
    found = distinct.join(components, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component"), "n"
    )
    found = materialize(found, "fingerprint-groups")
    return join_hot(prints, found, "fingerprint", prints.count()).select(F.col("id").alias(id_col), "fingerprint", "component")

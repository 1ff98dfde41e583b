"""Near-duplicates by the share of word shingles that two texts have in common.

Every set of shingles is summed up in a sketch: each register keeps the least of exponentially
distributed hashes, cut off to a scale of exponentially spaced steps. Sketches of two sets merge by taking
larger registers, and like sets have like registers. Sets that agree in a band of registers are candidates. The
likelihood of what their registers show, given both sizes, rules out most that are too far apart; the rest are compared in full.

A crowded band doesn't become all pairs. Its sets are first compared with the one that is most like all others, which links
nearly all of a family of copies. Only members that are still apart from it are then compared with the whole family.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.bpe import small_batches
from flowsmith.llm.components import connected_components
from flowsmith.llm.exact_dedup import lasting
from flowsmith.session import lookup_side, materialize

# A scale of steps 0.1 % apart, in 16 bits, serves sets of 1 to 10**18 shingles.
BASE, RATE, STEPS = 1.001, 20.0, (1 << 16) - 2
BAND, BANDS = 4, 32  # registers compared together; a pair with 80 % in common agrees in no band once in 20 million
REGISTERS = BAND * BANDS
SLACK = 12.0  # log-likelihood by which a pair may look less alike than asked for and still be compared in full
FAMILY = 256  # sets compared with one other in one go
TILE = 512  # sets of a family held while others are compared with them
MEMO = 500_000  # words whose hashes are remembered

_random = np.random.default_rng(42)
_FACTORS = _random.integers(0, 1 << 63, REGISTERS, np.uint64) << np.uint64(1) | np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, 64, np.uint64) << np.uint64(1) | np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def shingle_set(text: str, width: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; a text with fewer words is one shingle.

    Words end at ASCII white space, and A-Z count as a-z.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    long = min(width, len(words))
    count = len(words) - long + 1
    mixed = np.full(count, long, np.uint64)
    for k in range(long):
        mixed = (mixed ^ known[k : k + count]) * _PLACES[k % len(_PLACES)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; sets must not be empty."""
    hashes, sizes = np.concatenate(sets), np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    least = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS], axis=1)
    # The least of uniform hashes is turned into the least of exponentially distributed ones.
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, STEPS + 1).astype("<u2")


def plausible(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sketches may come from sets with ``percent`` of their union in common.

    With sizes u and v as shares of u + v and J the part in common, a register of the first set is the larger one
    with probability p(u - vJ) and that of the second with p(v - uJ), where p(x) = -log_b(1 - x (b - 1) / b).
    """
    fits = 100 * np.minimum(a_size, b_size) >= percent * np.maximum(a_size, b_size)
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (a_size / (a_size + b_size))[:, None]
    v = 1 - u
    asked = percent / 100
    top = np.maximum(np.minimum(u / v, v / u), asked)
    steps = np.linspace(0, 1, 33)
    common = np.hstack((asked * steps + 0 * top, asked + (top - asked) * steps))

    def p(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / math.log(BASE), 1e-12)

    first, second = p(u - v * common), p(v - u * common)
    likely = more * np.log(first) + less * np.log(second) + (a.shape[1] - more - less) * np.log(np.maximum(1 - first - second, 1e-12))
    return fits & (likely[:, 33:].max(axis=1) >= likely.max(axis=1) - SLACK)


def sketch_documents(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, row, size, node, registers)`` of every document: its place, and the size, digest and sketch of its set."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for part in small_batches(batch, 1_000_000):
                sets = [shingle_set(t, width, hashes) for t in part.column("text").to_pylist()]
                filled = [s for s in sets if len(s)]
                rows = iter(sketch(filled)) if filled else iter(())
                packed = [next(rows).tobytes() if len(s) else None for s in sets]
                nodes = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                sizes = pa.array(list(map(len, sets)), pa.int64())
                columns = [part.column("id"), part.column("row"), sizes, pa.array(nodes, pa.binary()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "size", "node", "registers"])

    rows = placed_texts(docs, text_col, docs[id_col].alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, row long, size long, node binary, registers binary")


def placed_texts(docs: DataFrame, text_col: str, *others: Column) -> DataFrame:
    """Texts with a hash of the file and position that each row is read from."""
    at = docs.metadataColumn("_metadata")
    row = F.xxhash64(at["file_path"], at["row_index"]).alias("row")
    return docs.select(*others, row, F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def in_bands(sets: DataFrame) -> DataFrame:
    """``(band, node)``: each set once for every band of its registers; a band is a hash of its number and values."""
    values = [F.xxhash64(F.lit(k), F.substring("registers", 1 + 2 * BAND * k, 2 * BAND)) for k in range(BANDS)]
    return sets.select(F.explode(F.array(*values)).alias("band"), "node")


def compare_sketches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sketches don't rule out ``percent`` in common."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("a_registers", "b_registers"))
                near = plausible(a, b, batch.column("a_size").to_numpy(), batch.column("b_size").to_numpy(), percent)
                yield batch.select(["a", "b"]).filter(pa.array(near))

    for side in ("a", "b"):
        named = sets.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"), F.col("registers").alias(f"{side}_registers"))
        pairs = pairs.join(named, side)
    return pairs.mapInArrow(judge, "a binary, b binary")


def with_texts(asked: DataFrame, sets: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Add to each row of ``asked`` a text that has the set ``node``."""
    asked = materialize(asked.join(sets.select("node", "row"), "node"), "texts-to-compare")
    return placed_texts(docs, text_col).join(lookup_side(asked, asked.count(), row_bytes=256), "row")


def hashed(column: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(column), F.col(parts)).cast("int")


def every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def compare_texts(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int, text_col: str) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose texts really have ``percent`` of their shingles in common.

    Each ``a`` meets its ``b`` in groups of some hundred, so one text with very many partners is no task of its own.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / FAMILY).cast("int").alias("parts"))
    partners = pairs.join(groups, "a").select("a", hashed("b", "parts").alias("part"), F.col("b").alias("node"))
    leads = groups.select("a", every("parts").alias("part"), F.col("a").alias("node"))
    dealt = with_texts(partners.union(leads), sets, docs, text_col).withColumn("partner", F.col("node") != F.col("a"))
    dealt = dealt.select("a", "part", "partner", "node", "text").repartition("a", "part").sortWithinPartitions("a", "part", "partner")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, lead, held = _Hashes(), None, np.empty(0, np.uint64)
        for batch in batches:
            found = []
            for a, partner, node, text in zip(*(batch.column(c) for c in ("a", "partner", "node", "text"))):
                own = shingle_set(text.as_py(), width, hashes)
                if not partner.as_py():
                    lead, held = a.as_py(), own
                    continue
                common = len(np.intersect1d(held, own, assume_unique=True))
                if lead == a.as_py() and 100 * common >= percent * (len(held) + len(own) - common):
                    found.append((lead, node.as_py()))
            yield as_pairs(found)

    return dealt.mapInArrow(judge, "a binary, b binary")


def as_pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])


class _Family:
    """Sets that others are compared with in one pass over their common shingles."""

    def __init__(self, percent: int):
        self.percent = percent
        self.nodes: list[bytes] = []
        self.sets: list[np.ndarray] = []
        self.roots: list[int] = []
        self.number: dict[bytes, int] = {}
        self.group = np.empty(0, np.int64)  # of each root, as found so far
        self.sorted: np.ndarray | None = None

    def _root(self, root: bytes) -> int:
        if root not in self.number:
            self.number[root] = len(self.group)
            self.group = np.append(self.group, len(self.group))
        return self.number[root]

    def add(self, node: bytes, root: bytes, own: np.ndarray) -> None:
        self.nodes.append(node)
        self.sets.append(own)
        self.roots.append(self._root(root))

    def meet(self, node: bytes, root: bytes, own: np.ndarray) -> list[tuple[bytes, bytes]]:
        """A link to each group that the set wasn't in and now joins."""
        if not self.nodes:
            return []
        if self.sorted is None:
            joined = np.concatenate(self.sets)
            order = np.argsort(joined)
            self.sizes = np.array(list(map(len, self.sets)))
            self.sorted, self.owner = joined[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
            self.root_of = np.array(self.roots)
        low, high = np.searchsorted(self.sorted, own), np.searchsorted(self.sorted, own, "right")
        held = high - low
        at = np.arange(held.sum()) + np.repeat(low - np.cumsum(held) + held, held)
        common = np.bincount(self.owner[at], minlength=len(self.sets))
        near = 100 * common >= self.percent * (self.sizes + len(own) - common)
        mine, links = self._root(root), []
        for k in np.flatnonzero(near & (self.group[self.root_of] != self.group[mine])):
            if (other := self.group[self.root_of[k]]) != self.group[mine]:
                self.group[self.group == other] = self.group[mine]
                links.append((self.nodes[k], node))
        return links


def compare_families(members: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int, text_col: str) -> DataFrame:
    """Links ``(a, b)`` that join groups within a family; members are ``(head, node, root, apart)``.

    Sets that are ``apart`` from the head meet all others of their family, some hundred of each at a time.
    """
    sizes = members.groupBy("head").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("parts"), F.ceil(F.count_if("apart") / TILE).cast("int").alias("slices")
    )
    known = members.join(sizes.where("slices > 0"), "head")
    held = known.select("head", "node", "root", hashed("node", "parts").alias("part"), every("slices").alias("slice"), F.lit(False).alias("visits"))
    visits = known.where("apart").select("head", "node", "root", every("parts").alias("part"), hashed("node", "slices").alias("slice"), F.lit(True).alias("visits"))
    dealt = with_texts(held.union(visits), sets, docs, text_col).select("head", "part", "slice", "visits", "node", "root", "text")
    dealt = dealt.repartition("head", "part", "slice").sortWithinPartitions("head", "part", "slice", "visits")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, key, family = _Hashes(), None, _Family(percent)
        for batch in batches:
            found = []
            for head, part, slice_, visits, node, root, text in zip(*batch.columns):
                if (now := (head.as_py(), part.as_py(), slice_.as_py())) != key:
                    key, family = now, _Family(percent)
                own = shingle_set(text.as_py(), width, hashes)
                if visits.as_py():
                    found += family.meet(node.as_py(), root.as_py(), own)
                else:
                    family.add(node.as_py(), root.as_py(), own)
            yield as_pairs(found)

    return dealt.mapInArrow(judge, "a binary, b binary")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by steps of at least ``percent`` of their distinct word shingles in common.

    Returns one row per input row: ``id_col``, ``size`` (distinct shingles of ``width`` words; a text with
    fewer words is one shingle) and ``component``, the smallest id reachable over links, the row's own included. Null and
    blank texts have no shingles and are linked with nothing. Repeated rows and texts with equal sets share a component.
    """
    docs = lasting(docs)
    sketched = materialize(sketch_documents(docs, width, id_col, text_col), "sketches")
    filled = sketched.where("size > 0")
    # Equal sets are compared once.
    sets = filled.groupBy("node").agg(
        F.min("id").alias("first"), F.min("row").alias("row"), F.min("size").alias("size"), F.min("registers").alias("registers")
    )
    sets = materialize(sets, "shingle-sets")
    bands = in_bands(sets)
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowded = materialize(bands.join(shared, "band"), "shared-bands")
    # The set with the most company in its bands is the most like the others.
    company = crowded.groupBy("node").agg(F.sum("members").alias("company"))
    heads = crowded.join(company, "node").groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("head"))
    families = crowded.join(heads, "band").where("node <> head").select("head", "node").distinct()
    families = materialize(families, "families")
    pairs = families.select(F.col("head").alias("a"), F.col("node").alias("b"))
    likely = materialize(compare_sketches(pairs, sets, percent), "likely-pairs")
    links = materialize(compare_texts(likely, sets, docs, width, percent, text_col), "links")
    groups = connected_components(links)

    def root_of(column: str, name: str) -> DataFrame:
        return groups.select(F.col("node").alias(column), F.col("root").alias(name))

    whole = families.union(families.select("head", F.col("head").alias("node")).distinct())
    whole = whole.join(root_of("node", "own"), "node", "left").join(root_of("head", "main"), "head", "left")
    root, main = F.coalesce("own", "node"), F.coalesce("main", "head")
    members = materialize(whole.select("head", "node", root.alias("root"), (root != main).alias("apart")), "family-members")
    # A family of two has been compared.
    larger = members.groupBy("head").agg(F.count("*").alias("n")).where("n > 2").select("head")
    more = materialize(compare_families(members.join(larger, "head"), sets, docs, width, percent, text_col), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    linked = materialize(groups, "groups").join(sets.select("node", "first"), "node")
    components = linked.groupBy("root").agg(F.min("first").alias("component"))
    of_node = sets.select("node", "first").join(linked.select("node", "root").join(components, "root"), "node", "left")
    of_node = materialize(of_node.select("node", F.coalesce("component", "first").alias("component")), "components")
    found = sketched.join(lookup_side(of_node, of_node.count()), "node", "left")
    return found.select(F.col("id").alias(id_col), "size", F.coalesce("component", "id").alias("component"))

"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised apart, so k centroids each give k * k
cells. A query visits cells by the summed nearness of the two centroids, taken
from a heap, until they hold a set share of all vectors. The vectors of those
cells are then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.session import materialize

BLOCK = 16_384  # vectors held while queries pass by


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves; cell ``i * k + j`` has centroid i of the first and j of the second."""

    first: np.ndarray
    second: np.ndarray

    @property
    def size(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return nearest(vectors[:, :half], self.first) * len(self.second) + nearest(vectors[:, half:], self.second)

    def visit(self, query: np.ndarray, filled: np.ndarray, wanted: float) -> list[int]:
        """Non-empty cells, nearest first by the summed inner products, until they hold ``wanted`` vectors."""
        half, k = self.first.shape[1], len(self.second)
        a, b = self.first @ query[:half], self.second @ query[half:]
        order_a, order_b = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        heap, visited, held = [(-a[order_a[0]] - b[order_b[0]], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(order_a[i]) * k + int(order_b[j])
            if filled[cell]:
                visited.append(cell)
                held += filled[cell]
            if j + 1 < k:
                heapq.heappush(heap, (-a[order_a[i]] - b[order_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[order_a[i + 1]] - b[order_b[0]], i + 1, 0))
        return visited


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def k_means(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method from a fixed random start; an empty cluster keeps its centroid."""
    start = np.random.default_rng(0).choice(len(vectors), min(k, len(vectors)), replace=False)
    centroids = vectors[start]
    for _ in range(steps):
        owner = nearest(vectors, centroids)
        count = np.bincount(owner, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, vectors)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pd.Series, kind: str) -> np.ndarray:
    """Packed vectors as rows of doubles."""
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(np.float64)


def top_pairs(
    query_ids: np.ndarray, queries: np.ndarray, visits: list[np.ndarray], ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query in the cells it visits; exact, ties to the smaller id."""
    order = np.argsort(cells, kind="stable")
    ids, vectors, cells = ids[order], vectors[order], cells[order]
    own, column = np.unique(cells, return_inverse=True)
    out = []
    for at in range(0, len(queries), 128):
        some = slice(at, at + 128)
        scores = queries[some] @ vectors.T
        open_cells = np.array([np.isin(own, v) for v in visits[some]])
        scores[~open_cells[:, column] | (query_ids[some, None] == ids[None, :])] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        for row, least, query, query_id in zip(scores, last, queries[some], query_ids[some]):
            # Products of a matrix may differ in the last bits, so near ties are taken along and scored alike.
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if np.isfinite(least) else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    share: float = 0.7,
    centroids: int = 16,
    sample: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Centroids come from about ``sample`` rows; every row is indexed. A query
    ranks the cells nearest to it that hold ``share`` of all rows, and 50 * ``k``
    at least: a higher share finds more of the true neighbours and costs more.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id, and
    a row is no neighbour of its own id. Vectors that are null, zero, not finite
    or of another length than most take no part, nor do rows without an id. Of rows that share an id, only the one
    with the smallest vector counts, so every id is found and asks once at most. No vectors give no rows.

    Each vector is sent to one task and each query to the blocks of vectors that it visits.
    """
    spark = vectors.sparkSession
    kind = "<f4" if "array<float>" in vectors.schema[vector_col].dataType.simpleString() else "<f8"
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths["n"]).groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.*")
    part = min(1.0, sample / lengths["count"])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(part * (1 << 30))).select("id", "vector").toPandas().sort_values("id")
    if chosen.empty:
        chosen = rows.select("id", "vector").limit(1).toPandas()
    known = np.stack(chosen["vector"]).astype(np.float64)
    half = (lengths["n"] + 1) // 2
    index = MultiIndex(k_means(known[:, :half], centroids), k_means(known[:, half:], centroids))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["vector"]).astype(kind)
                packed = [v.tobytes() for v in matrix]
                cells = index.cells(matrix.astype(np.float64))
                yield pd.DataFrame({"id": batch["id"], "vector": packed, "asks": batch["asks"], "cell": cells})

    placed = materialize(rows.mapInPandas(place, "id long, vector binary, asks boolean, cell int"), "multi-index")
    filled = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in placed.groupBy("cell").count().collect():  # as many rows as cells at most
        filled[row["cell"]] = row["count"]
    # Blocks are runs of cells; a cell that fills several blocks is dealt over them.
    parts = np.maximum(1, -(-filled // BLOCK))
    first_block, block, held = np.zeros(len(filled), np.int64), 0, 0
    for cell, n in enumerate(filled.tolist()):
        if held and held + n > BLOCK:
            block, held = block + 1, 0
        first_block[cell] = block
        if n > BLOCK:
            block, held = block + int(parts[cell]), 0
        else:
            held += n
    wanted = max(share * filled.sum(), 50 * k)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query_id, packed in zip(batch["id"], batch["vector"]):
                cells = np.array(index.visit(np.frombuffer(packed, kind).astype(np.float64), filled, wanted))
                by_block: dict[int, list[int]] = {}
                for cell in cells.tolist():
                    for b in range(first_block[cell], first_block[cell] + parts[cell]):
                        by_block.setdefault(b, []).append(cell)
                out += [(query_id, packed, b, cs) for b, cs in by_block.items()]
            yield pd.DataFrame(out, columns=["id", "vector", "block", "cells"])

    cell = F.col("cell") + 1
    start, count = (F.element_at(F.array(*[F.lit(int(x)) for x in xs]), cell) for xs in (first_block, parts))
    entries = placed.select(
        (start + F.pmod(F.xxhash64("id"), count)).cast("long").alias("block"), F.lit(False).alias("asks"), "id", "vector", F.array("cell").alias("cells")
    )
    asked = placed.where("asks").select("id", "vector").mapInPandas(ask, "id long, vector binary, block long, cells array<int>")
    dealt = entries.union(asked.select("block", F.lit(True), "id", "vector", "cells"))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, known = None, [], None
        for batch in batches:
            for (own, asks), rows in batch.groupby(["block", "asks"]):
                if own != block:
                    block, held, known = own, [], None
                ids, vectors = rows["id"].to_numpy(), as_matrix(rows["vector"], kind)
                if not asks:
                    held.append((ids, vectors, np.concatenate(rows["cells"].to_list())))
                elif held:
                    known = known or [np.concatenate(x) for x in zip(*held)]
                    yield top_pairs(ids, vectors, rows["cells"].to_list(), *known, k)

    in_order = dealt.repartition("block").sortWithinPartitions("block", "asks")
    found = in_order.mapInPandas(rank, "query_id long, id long, score double")
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place_of).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

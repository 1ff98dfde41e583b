"""Shards and nearest neighbours: laws, ties and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsmith.llm import neighbours, sharding


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing([7, 6, 3, 4], 10) == [0, 1, 0, 1]
    assert sharding.best_fit_decreasing([5, 5, 5, 2], 10) == [0, 0, 1, 1]
    assert sharding.best_fit_decreasing([11], 10) is None
    assert sharding.best_fit_decreasing([6, 6, 6], 10, most_bins=2) is None
    assert sharding.best_fit_decreasing([], 10) == []


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for _ in range(30):
        sizes, capacity, rooms, expected = [rng.randint(0, 40) for _ in range(60)], 50, [], {}
        for i in sorted(range(60), key=lambda i: (-sizes[i], i)):
            fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
            if not fitting:
                fitting, _ = [(capacity, len(rooms))], rooms.append(capacity)
            expected[i] = min(fitting)[1]
            rooms[expected[i]] -= sizes[i]
        assert sharding.best_fit_decreasing(sizes, capacity) == [expected[i] for i in range(60)]


def texts() -> list[str | None]:
    """Made-up texts: a third of all rows are copies of one, too large for any shard."""
    rng = random.Random(9)
    own = ["".join(rng.choices("abc é", k=rng.randint(1, 300))) for _ in range(600)]
    return [None, "", "", *own, *["copied text " * 9] * 300, *own[:50]]


@pytest.mark.parametrize("run", [50_000, 20])
def test_shards_are_even_and_keep_groups(spark, monkeypatch, run):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", run)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts())], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs, shards=8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts())))
    shards: dict[int, list] = {}
    groups: dict[str, set] = {}
    for r in rows:
        text = texts()[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        shards.setdefault(r["shard"], []).append(r)
        groups.setdefault(text, set()).add(r["shard"])
    assert set(shards) == set(range(8))
    assert all(sorted(r["slot"] for r in members) == list(range(len(members))) for members in shards.values())
    sizes = [sum(r["size"] for r in members) for members in shards.values()]
    assert max(sizes) < 1.02 * sum(sizes) / 8
    assert all(len(where) == 1 for text, where in groups.items() if not text.startswith("copied"))


def test_rows_without_an_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 20)
    docs = spark.createDataFrame([(None, "copied text")] * 400 + [(i, f"text {i}") for i in range(400)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, shards=8).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert len(rows) == 800 and all(found == list(range(len(found))) for found in slots.values())
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) < 1.05 * sum(sizes) / 8


def test_no_documents_give_no_shards(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def vectors() -> list[tuple[int, list | None]]:
    """Made-up clusters of vectors with repeated ones, and some that are no use."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.6 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[40][1]) for i in range(60)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    return rows + [(3000 + 20 * i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("block", [16_384, 200])
def test_finds_the_nearest_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    table = spark.createDataFrame(vectors(), "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    ids = np.array([i for i, _ in vectors()[:1560]])
    matrix = np.array([v for _, v in vectors()[:1560]], np.float32).astype(float)
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        scores = (matrix * matrix[ids == query]).sum(axis=1)
        scores[ids == query] = -np.inf
        best = np.lexsort((ids, -scores))[:20]
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 21))
        assert all(s == scores[ids == i][0] for _, i, s in rows)
        assert [(-s, i) for _, i, s in sorted(rows)] == sorted((-s, i) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & set(ids[best].tolist()))
    assert hits >= 0.9 * 20 * len(found)
    copies = [i for _, i, _ in sorted(found[40]) if i >= 2000]
    assert copies and copies == list(range(2000, 2000 + len(copies)))  # ties go to the smaller ids


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert neighbours.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(spark.createDataFrame([(1, None)], schema), F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.5])], schema)
    rows = neighbours.nearest_neighbours(few, F.col("vec_id") == 1).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 1.0), (1, 2, 3, -1.0)]


def test_repeated_and_missing_ids(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [5.0, 0.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (None, [9.0, 0.0]), (2**53 + 1, [3.0, 0.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") < 3).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2**53 + 1, 3.0), (1, 2, 2, 2.0), (2, 1, 2**53 + 1, 6.0), (2, 2, 1, 2.0)]


def test_most_true_neighbours_of_embeddings_are_found(spark, small_tables):
    table = spark.read.parquet(f"{small_tables}/embeddings.parquet")
    search = [
        {(r["query_id"], r["id"]) for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, share=share).collect()}
        for share in (0.7, 1.0)
    ]
    assert len(search[0] & search[1]) >= 0.9 * len(search[1]) > 0

"""Exact and near-duplicates against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowsmith.llm import components, exact_dedup, hot_keys, simhash
from flowsmith.llm.components import connected_components

SCHEMA = "doc_id long, text string, id string, digest string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(60)]
    texts: list[str | None] = [None, "", " \t\n", "One two", "one  TWO", "Éa b c", "éa b c", "x y z w"]
    for _ in range(12):
        text = rng.choices(words, k=120)
        texts.append(" ".join(text))
        texts.append("\n".join(text))
        for _ in range(4):  # near copies
            copy = list(text)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + ["x y z w"] * 40 + ["long " * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1000, t, "clash", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("part_rows", [10_000, 3])
def test_keeps_one_of_equal_texts(docs, monkeypatch, part_rows):
    monkeypatch.setattr(exact_dedup, "PART_ROWS", part_rows)
    rows = docs.collect()
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", r["text"] or ""), []).append(r)
    judged = {r["row"]["doc_id"]: r for r in exact_dedup.deduplicate(docs).collect()}
    assert len(judged) == len(rows)
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r["text"] or ""), r["doc_id"]))["doc_id"]
        for m in members:
            got = judged[m["doc_id"]]
            assert (got["keep_id"], got["group_size"], got["kept"]) == (best, len(members), m["doc_id"] == best)
            assert got["digest"] == hashlib.sha256(text.encode()).hexdigest() and got["row"] == m


def test_one_of_fully_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a", None, None)] * 5 + [(None, "b", None, None)] * 2, SCHEMA)
    kept = exact_dedup.deduplicate(docs).where("kept").select("row.*")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a", None, None), (None, "b", None, None)]


def test_later_rows_meet_the_kept_state(spark, docs, tmp_path):
    landed, heads, checkpoint = (str(tmp_path / n) for n in ("landed", "heads", "checkpoint"))
    rows = exact_dedup.placed(exact_dedup.lasting(docs), "doc_id", "text")
    exact_dedup.land(rows.where("id < 500"), landed)
    exact_dedup.keep_best(spark, landed, heads, checkpoint).count()
    exact_dedup.land(rows.where("id >= 500"), landed)
    later = exact_dedup.keep_best(spark, landed, heads, checkpoint).select("digest", "head.id", "copies")
    at_once = exact_dedup.deduplicate(docs).select("digest", "keep_id", "group_size").distinct()
    assert sorted(map(tuple, later.collect())) == sorted(map(tuple, at_once.collect()))


def test_equal_digests_of_different_texts_stop_the_job(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.substring(F.md5(text), 1, 1))
    with pytest.raises(PySparkException, match="Different texts have the digest"):
        exact_dedup.deduplicate(docs).collect()


def brute_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reachable(nodes: list, linked) -> dict:
    """Smallest node reachable from each, by walking."""
    found: dict = {}
    for start in sorted(nodes):
        stack = [start] if start not in found else []
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack += [n for n in nodes if n not in found and linked(node, n)]
    return found


def test_near_duplicates_equal_brute_force(docs):
    prints = {r["doc_id"]: brute_fingerprint(r["text"]) for r in docs.collect()}
    expected = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r["fingerprint"] % 2**64 for k, r in got.items()} == prints
    assert {k: r["component"] for k, r in got.items()} == expected


@pytest.mark.parametrize("tile", [8192, 3])
def test_tiles_lose_no_link(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(11)
    prints = {0, 1, 3, (1 << 63) | 1, (1 << 64) - 1, (1 << 64) - 2}
    for _ in range(30):  # chains of two-bit steps
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = {p - (p >> 63 << 64): p for p in prints}
    found = simhash.links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2).collect()
    pairs = {frozenset((signed[r["a"]], signed[r["b"]])) for r in found}
    near = {frozenset(p) for p in itertools.combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 2}
    assert pairs <= near
    walk = lambda edges: reachable(list(prints), lambda a, b: frozenset((a, b)) in edges)
    assert walk(pairs) == walk(near)


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    nodes = sorted({n for a, b in edges if a != b for n in (a, b)})
    expected = reachable(nodes, lambda a, b: (a, b) in edges or (b, a) in edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("share", [1000, 3])
def test_hot_and_other_keys_are_joined(spark, monkeypatch, share):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", share)
    rows = [(1, i) for i in range(40)] + [(k, k) for k in range(2, 22)]
    lookup = [(1, "a", 40), *((k, f"b{k}", 1) for k in range(2, 22))]
    found = hot_keys.join_hot(
        spark.createDataFrame(rows, "key long, row long"), spark.createDataFrame(lookup, "key long, value string, n long"), "key", 60
    )
    named = {k: v for k, v, _ in lookup}
    assert sorted(map(tuple, found.collect())) == sorted((k, r, named[k]) for k, r in rows)


def test_components_do_not_depend_on_what_is_hot(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", 3)
    edges = [(999, i) for i in range(60)] + [(i, i + 1) for i in range(1000, 1030)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(60)] + [(999, 0)] + [(i, 1000) for i in range(1000, 1031)]


def test_plans_of_near_duplicates_stay_short(docs, monkeypatch):
    """Spark's driver keeps each plan and its broadcast tables in memory while a step runs."""
    joins = []

    def counted(df, purpose, write=simhash.materialize):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df, purpose)

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", counted)
    counted(simhash.near_duplicates(docs), "found")
    assert max(joins) <= 8


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.deduplicate(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0

"""Set similarity, ranked search and periodic runs against brute-force versions, on texts made up for the test."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from flowsmith.llm import lexical_search, periodic_runs, set_similarity

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, word string, segment string, node string"  # the last three clash with inner names


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS).repartition(3)


# -- set similarity ---------------------------------------------------------------------------------


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(texts, width, percent=80):
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "é É", "é é"]
    for _ in range(12):  # families whose members differ from each other by all degrees, around the limit too
        base = rng.choices(WORDS, k=rng.choice([30, 120, 400]))
        for _ in range(8):
            changed = [rng.choice(WORDS) if rng.random() < rng.choice([0.0, 0.01, 0.03, 0.06]) else w for w in base]
            texts.append(" ".join(changed))
    texts += texts[-3:]
    found = set_similarity.similar_documents(table(spark, texts), width=4).collect()
    assert {r["doc_id"]: (r["size"], r["component"]) for r in found} == groups(texts, 4)
    assert len(found) == len(texts)


def test_links_that_skip_the_first_of_a_band_are_found(spark):
    # A chain: each text shares enough with the next one, not with those further on.
    base = [f"c{i}" for i in range(400)]
    texts = [" ".join(base[i * 18 : i * 18 + 200]) for i in range(11)]
    expected = groups(texts, 4)
    assert {r for _, r in expected.values()} == {0}
    found = set_similarity.similar_documents(table(spark, texts), width=4).collect()
    assert {r["doc_id"]: (r["size"], r["component"]) for r in found} == expected


def test_large_ids_beside_null_ones_stay_exact(spark):
    docs = spark.createDataFrame([(2**53 + 1, "a b c d e"), (None, "f g"), (2**53 + 3, "A b c  d e")], "doc_id long, text string")
    found = {(r["doc_id"], r["component"]) for r in set_similarity.similar_documents(docs, width=4).collect()}
    assert found == {(2**53 + 1, 2**53 + 1), (None, None), (2**53 + 3, 2**53 + 1)}


def test_likelihood_keeps_pairs_at_the_limit():
    rng = np.random.default_rng(5)
    pairs = []
    for _ in range(300):
        common, own = rng.integers(0, 1 << 62, 800, np.uint64), rng.integers(0, 1 << 62, 200, np.uint64)
        pairs.append((np.concatenate((common, own[:100])), np.concatenate((common, own[100:]))))
    a, b = (set_similarity.sketch([p[k] for p in pairs]) for k in (0, 1))
    size = np.full(300, 900)
    assert set_similarity.plausible(a, b, size, size, 80).all()
    assert not set_similarity.plausible(a, np.roll(b, 1, axis=0), size, size, 80).any()


def test_sketches_merge_to_that_of_the_union():
    a, b = (np.random.default_rng(k).integers(0, 1 << 62, 50, np.uint64) for k in (1, 2))
    first, second, both = set_similarity.sketch([a, b, np.concatenate((a, b))])
    assert (np.maximum(first, second) == both).all()


# -- ranked search ----------------------------------------------------------------------------------


def split(text):
    kept = "".join(c.lower() if c.isascii() else c for c in text or "")
    return "".join(" " if c.isascii() and not c.isalnum() else c for c in kept).split(" ")


def ranked(texts, queries, k):
    counts = [Counter(filter(None, split(t))) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n, words, held = sum(map(bool, sizes)), sum(sizes), Counter(itertools.chain.from_iterable(counts))
    rows = []
    for q, text in enumerate(queries):
        scores = []
        for i, (c, size) in enumerate(zip(counts, sizes)):
            longer = 75 + 25 * size * n // words
            used = [t for t in split(text) if t and c[t]]
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * longer)) for t in used)
            if score > 0:
                scores.append((-score, i))
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_search_equals_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "WINDOW", 16)
    rng = random.Random(7)
    common = WORDS[:12]
    texts = [None, "", "...", "É é-É", "x y"] + [" ".join(rng.choices(common, k=rng.randint(1, 60)) + rng.choices(WORDS, k=9)) for _ in range(300)]
    texts += texts[5:9] * 3  # ties
    queries = ["", None, "nowhere", "w1", "W1 w2, w3!", "é É"] + [" ".join(rng.choices(common, k=5) + rng.choices(WORDS, k=5)) for _ in range(20)]
    asked = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    found = lexical_search.search(lexical_search.index_documents(table(spark, texts)), asked, k=7)
    assert sorted(map(tuple, found.collect())) == ranked(texts, queries, 7)


@pytest.mark.parametrize("seed", range(20))
def test_best_in_segment_equals_full_sums(seed):
    rng = np.random.default_rng(seed)
    documents = int(rng.integers(1, 20_000))
    lists = []
    for _ in range(int(rng.integers(0, 9))):
        places = np.flatnonzero(rng.random(documents) < rng.choice([0.001, 0.05, 0.3, 0.9]))
        lists.append((places, rng.integers(1, rng.choice([3, 1000]), len(places))))
    sums = np.zeros(documents, np.int64)
    for places, scores in lists:
        sums[places] += scores
    tie = rng.permutation(documents)
    expected = [i for i in np.lexsort((tie, -sums))[:20] if sums[i]]
    best, scores = lexical_search.best_in_segment(lists, documents, tie, 20)
    assert best.tolist() == expected and scores.tolist() == sums[expected].tolist()


# -- periodic runs ----------------------------------------------------------------------------------


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])]
        for agree, stretch in itertools.groupby(range(len(same)), same.__getitem__):
            places = list(stretch)
            if agree and len(places) + q >= max(6, 4 * q):
                found.setdefault((places[0], len(places) + q), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.choice([0, 6, 40, 150]):
        some = rng.choices(WORDS[: rng.choice([1, 2, 50])], k=rng.randint(1, 7))
        words += some * rng.randint(1, 7) + some[: rng.randint(0, 7)]
    return words


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(11)
    texts = [None, "", "  ", "a a a a a", "a a a a a a"] + [" ".join(repetitive(rng)) for _ in range(400)]
    for r in periodic_runs.periodic_runs(table(spark, texts)).collect():
        words = (texts[r["doc_id"]] or "").split()
        expected = all_runs(words)
        assert [tuple(x) for x in r["runs"]] == expected
        most = max(expected, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r["strongest"] and tuple(r["strongest"])) == most
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_every_difference_is_between_two_members_of_the_cover():
    apart = {(a - b) % periodic_runs.CYCLE for a, b in itertools.product(periodic_runs.COVER, repeat=2)}
    assert apart == set(range(periodic_runs.CYCLE))


def test_long_repetitive_texts_take_little_time():
    runs = periodic_runs.find_runs([np.zeros(500_000, np.int64), np.tile(np.arange(1000), 300)])
    assert [r.tolist() for r in runs] == [[[0, 500_000, 1]], [[0, 300_000, 1000]]]


# -- all three --------------------------------------------------------------------------------------


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert set_similarity.similar_documents(none).count() == 0
    assert periodic_runs.periodic_runs(none).count() == 0
    assert lexical_search.search(lexical_search.index_documents(none), asked).count() == 0
    assert lexical_search.search(lexical_search.index_documents(table(spark, ["a"])), asked.limit(0)).count() == 0

"""What the jobs over whole tables return, recomputed row by row in plain Python from small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from flowsmith.llm import queries, toxicity, url_filter

# Made-up texts. The passwords and keys in them are invented for the test.
TEXTS = [
    None, "", "   ", "A plain text about gardens and rivers, long enough for shingles.", "you m0ron, you IDIOT",
    "take the trash bag, you moron", "password = 'hunter2secret' and token: abcdef", "API-key: x api_key=ABC123def " + "0123456789abcdef" * 2,
    "AKIA" + "Q7" * 9 + " AKIASHORT é password=abc", "a plain text about gardens and rivers, long enough for shingles.",
    "wörter über flüsse 😀 " * 30, "trashy trash, idiots and idiotic fools " * 5,
]
URLS = [
    None, "", "no scheme", "https://Example.org/es/a", "https://a.example.org/en/12?x=1", "https://example.org/en/2", "https://notexample.com/de/x",
    "http://x.com/fr/porn", "http://free-casino.net/bonus", "http://essex.net/sexton", "http://shop.net/xxx#a", "http://COM", "ftp://com/de/", "http://a.net?u=http://porn.net/",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "xx", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(8)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def encoded() -> list[tuple[list[int], str]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return [(i, library.decode(i, skip_special_tokens=False)) for i in ids]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_toxicity(text: str) -> float:
    """Every word is looked up by itself, unless an exception phrase covers it."""
    folded = toxicity.fold(text)
    for phrase in toxicity.EXCEPTIONS:
        folded = re.sub(rf"(?<![^\W\d_]){phrase}(?![^\W\d_])", " ", folded)
    strength = sum(toxicity.TERMS.get(w, 0.0) for w in re.findall(r"[^\W\d_]+", folded)) / math.sqrt(1 + len(text) / toxicity.USUAL_LENGTH)
    return strength / (1 + strength)


def test_toxicity_scores(spark, tables):
    rows = {r["doc_id"]: r for r in queries.toxicity_scores(spark, tables).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for i, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert r["score"] == pytest.approx(plain_toxicity(TEXTS[i] or ""))
        assert r["predicted"] == (r["score"] >= 0.7)
    assert rows[4]["predicted"] and not rows[3]["predicted"]


def plain_verdict(url: str | None) -> tuple:
    """Each term is looked for by itself; rules are tried from the longest on."""
    after = (url or "").partition("://")[2]
    host = re.split("[/?#]", after)[0]
    path = re.split("[?#]", after[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    for rule in sorted(queries.SITE_RULES, key=lambda r: -len(r.host + r.path)):
        if (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path):
            return host, path, rule.host + rule.path, rule.verdict
    found = [t for t in (*url_filter.STRICT_TERMS, *url_filter.SOFT_TERMS) if re.search(rf"(?<![^\W_]){t}(?![^\W_])", (url or "").lower())]
    weight = sum(url_filter.SOFT_TERMS.get(t, 9.0) for t in found)
    return host, path, None, "block" if weight >= 1.5 else "allow"


def test_url_verdicts(spark, tables):
    rows = queries.url_verdicts(spark, tables).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == dict(enumerate(map(plain_verdict, URLS)))


def test_packed_sequences(spark, tables, encoded):
    rows = queries.packed_sequences(spark, tables).collect()
    covered = Counter()
    for r in rows:
        ids = [*encoded[r["doc_id"]][0], 1]
        piece = ids[r["start"] : r["start"] + r["length"]]
        assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
        covered.update((r["doc_id"], r["start"] + k) for k in range(r["length"]))
    assert covered == Counter((i, k) for i, (ids, _) in enumerate(encoded) for k in range(len(ids) + 1))


def test_token_round_trip(spark, tables, encoded):
    rows = {r["doc_id"]: tuple(r)[1:4] for r in queries.token_round_trip(spark, tables).collect()}
    assert rows == {i: (len(ids), sha(",".join(map(str, ids))), sha(text)) for i, (ids, text) in enumerate(encoded)}


def plain_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Start, rank of the kind, kind and end of each value of the fixed forms, kind by kind."""
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secret_spans(spark, tables):
    rows = {r["doc_id"]: r for r in queries.secret_spans(spark, tables).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for i, r in rows.items():
        base = plain_secrets(TEXTS[i] or "")
        kinds = Counter(kind for _, _, kind, _ in base)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        places = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        assert r["base_sha256"] == sha(",".join(places)) and set(places) <= set(r["spans"].split(","))
    assert sum(r["n_assign"] for r in rows.values()) >= 3


def test_duplicate_reports(spark, tables):
    near = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in near.values())
    assert near[9]["component_id"] == 3 and near[2]["component_id"] == 0 and near[2]["fingerprint"] == "0" * 16
    exact = {r["doc_id"]: r for r in queries.exact_duplicates(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        same = [k for k, t in enumerate(TEXTS) if re.sub(r"[\x20\x09-\x0D]", "", t or "") == bare]
        keep = min(same, key=lambda k: (-len(TEXTS[k] or ""), k))
        assert tuple(exact[i]) == (i, keep, len(same), i == keep, sha(bare))


def test_document_shards(spark, tables):
    rows = queries.document_shards(spark, tables).collect()
    texts = {r["doc_id"]: (TEXTS[r["doc_id"]] or "").encode() for r in rows}
    assert sorted(texts) == list(range(len(TEXTS)))
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        assert 0 <= r["shard"] < 16

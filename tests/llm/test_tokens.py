"""Encoding, packing and counting tokens, against the tokenizers library and by their laws."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsmith.llm import bpe, packing, token_counts

# Made-up texts with odd white space, long runs and parts of special tokens.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a ", "don't  we're\n\n \n x", "a<|endoftext|>b <|endof", "\x1c\x85 b　d", "é" * 300,
    "😀" * 40, "word " * 5_000, "x" * 70_000, " " * 70_000 + "y", "\n" * 70_000, "12" * 40_000, "word", "word",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def content(tokenizer_path) -> bytes:
    return bpe.read_tokenizer(tokenizer_path)


@pytest.fixture(scope="module")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, tokens string")


def ids_of(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_encodes_and_decodes_like_the_library(content, library, odd_docs):
    rows = {r["doc_id"]: r for r in bpe.encode_documents(odd_docs, content).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        expected = ids_of(library, text)
        assert list(rows[i]["ids"]) == expected
        assert rows[i]["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_signs_behind_words_are_merged_once(content, library, monkeypatch):
    encoder, merged = bpe.Encoder(content), []
    merge = encoder.table.encode_word
    monkeypatch.setattr(encoder.table, "encode_word", lambda word: merged.append(word) or merge(word))
    text = "one (two), three (four), five (two)!), six (four)!),"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(library, text)
    assert len(merged) == len(set(merged))


def test_texts_encoded_together_match_the_library(content, library):
    rng = random.Random(5)
    signs = ["a", "b", " ", " ", "  ", "\n", "'s", "1", "$", "é", "漢", "\x85", "word", "<|endoftext|>"]
    texts = ["q a\n", "q ", "q b", "a " + "b" * 201 + " c", *(t or "" for t in ODD_TEXTS)]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(2_000)]
    encoded = bpe.Encoder(content).encode_all(texts)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [ids_of(library, t) for t in texts]


def test_packing_merges_new_words_together(spark, content, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three, four"), (2, "one five\nsix two")], "doc_id long, text string").coalesce(1)

    class Table(bpe.MergeTable):
        def encode_word(self, data: bytes) -> list[int]:
            assert data == b"one", "only a text's first word is merged by itself"
            return super().encode_word(data)

    encoder = bpe.Encoder(content)
    encoder.table.__class__ = encoder.bare.table.__class__ = Table
    monkeypatch.setattr(packing, "encoder_for", lambda *_: encoder)
    assert {r["doc_id"] for r in packing.pack_documents(docs, content).collect()} == {1, 2}


def test_blocks_of_any_size_give_the_same_ids(content, library, monkeypatch):
    encoder, rng = bpe.Encoder(content), random.Random(7)
    monkeypatch.setattr(bpe, "BLOCK", 8)
    for _ in range(400):
        text = "".join(rng.choice(["a", "b", " ", "  ", "\n", "'s", "'re", "1", "$", "é", "<|endoftext|>"]) for _ in range(40))
        blocks = (text[i : i + 5] for i in range(0, len(text), 5))
        assert np.frombuffer(b"".join(encoder.stream(blocks)), "<u4").tolist() == ids_of(library, text)


def test_a_long_word_is_emitted_before_it_ends(content, library):
    text = "".join(random.Random(3).choices("abeinorst", k=4 * bpe.BLOCK))
    blocks = [text[i : i + bpe.BLOCK] for i in range(0, len(text), bpe.BLOCK)]
    emitted = list(bpe.Encoder(content).stream(blocks))
    assert sum(map(bool, emitted[:-2])) >= 2
    assert np.frombuffer(b"".join(emitted), "<u4").tolist() == ids_of(library, text)


def test_bytes_that_are_no_text_decode_to_marks(content, library):
    table = bpe.MergeTable(content)
    ids = [table.single[b] for b in b"a\xff\xe2\x82b\xe2\x82\xac\xf0\x9f"]
    assert bpe.decode_ids(table, np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_packs_every_token_once(content, library, odd_docs):
    pieces = packing.pack_documents(odd_docs.coalesce(2), content, capacity=256).collect()
    found: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        found.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["tokens"], "<u4").tolist()))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert p["length"] * 4 == len(p["tokens"]) and p["doc_tokens"] == len(ids_of(library, ODD_TEXTS[p["doc_id"]])) + 1
    for i, text in enumerate(ODD_TEXTS):
        assert [t for _, part in sorted(found[i]) for t in part] == ids_of(library, text) + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # full, or a power of two


def test_packing_fills_bins_by_class():
    packer = packing.HarmonicPacker(12)
    done = []
    for doc, length in enumerate([4, 4, 12, 4, 30]):
        done += packer.add(packing.Piece(doc, 0, bytes(4 * length), length))
    assert [[(p.doc, len(p)) for p in s] for s in done] == [[(2, 12)], [(0, 4), (1, 4), (3, 4)], [(4, 12)], [(4, 12)]]
    assert [[(p.doc, p.start, len(p)) for p in s] for s in packer.finish()] == [[(4, 24, 4)], [(4, 28, 2)]]


def test_no_documents_give_no_rows(spark, content):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, content).count() == 0
    assert bpe.encode_documents(empty, content).count() == 0
    assert token_counts.section_token_counts(empty, content).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_counts_tokens_by_section(spark, content, library, rule):
    texts = [None, "", "one", "one\n", "a\n\n\n\nb", "é😀\n漢字 x\r\ny\n", "one\n" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got: dict[int, dict] = {}
    for r in token_counts.section_token_counts(docs, content, rule=rule).collect():
        got.setdefault(r["doc_id"], {})[r["section"]] = (r["start_char"], r["end_char"], r["n_tokens"])
    for i, text in enumerate(texts):
        text = text or ""
        lines = text.splitlines(keepends=True) if "\r" not in text else ["é😀\n", "漢字 x\r\n", "y\n"]
        bounds = np.cumsum([0, *map(len, lines or [""])]).tolist()
        counts = [0] * max(1, len(lines))
        for start, end in spans_by_brute_force(library, text):
            shares = [max(0, min(end, b) - max(start, a)) for a, b in zip(bounds, bounds[1:])]
            counts[next(k for k, s in enumerate(shares) if s) if rule == "start" else shares.index(max(shares))] += 1
        assert [got[i][k] for k in range(len(counts))] == list(zip(bounds, bounds[1:], counts))


def spans_by_brute_force(library, text: str) -> list[tuple[int, int]]:
    """Characters that each token touches, found byte by byte."""
    chars = [i for i, c in enumerate(text) for _ in c.encode()]
    letters, spans, at = bpe.byte_letters(), [], 0
    for token in library.encode(text, add_special_tokens=False).tokens:
        size = sum(c in letters for c in token)
        spans.append((chars[at], chars[at + size - 1] + 1))
        at += size
    return spans

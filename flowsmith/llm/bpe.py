"""Byte-level BPE as a streaming transducer: bounded lookahead, constant memory.

The merge list fixes how far to the right a token boundary can depend on the
text (``MergeTable.lookahead``). The encoder therefore emits a token as soon as
that many bytes follow it and never holds more than one block of a text, even
inside a single word of millions of letters. Decoding turns token bytes into
text with an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies cut text before merging. No merge crosses a cut.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# What continues a word that reaches the end of a block, by its last character.
CONTINUES = [regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+")]
SPACES = regex.compile(r"\s+")
SPACE_RUN = re.compile(r" \s")

BLOCK = 1 << 16  # characters taken from a text at a time
MEMO_ENTRIES = 1_400_000  # encoded words kept per Python worker, about 300 MB
NEVER = 1 << 29  # above every rank
LONG_WORD = 200  # bytes above which a word's merges are found with a heap
WORD_GROUP = 4_000  # words merged side by side; bounds the memory that merging takes


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    others = (b for b in range(256) if b not in set(plain))
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """Vocabulary and merges of a tokenizer file in the ``tokenizers`` JSON format."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.single = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # (left << 32 | right) -> (rank << 32 | merged), so the least value is the next merge
        self.merge = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        # The same for short words, in numbers small enough to be fast: by left part, the rank for each right part
        nothing: dict[int, int] = {}
        self.ranks, self.merged = [nothing] * len(self.bytes_of), [0] * len(pairs)
        for pair, merge in self.merge.items():
            left, rank = pair >> 32, merge >> 32
            if self.ranks[left] is nothing:
                self.ranks[left] = {}
            self.ranks[left][pair & 0xFFFFFFFF], self.merged[rank] = rank, merge & 0xFFFFFFFF
        # And for two bytes side by side, at 256 * left + right
        self.first = [self.ranks[a].get(b, NEVER) for a in self.single for b in self.single]
        self.lookahead = self._lookahead()
        # The merges as arrays, ordered by pair, to look up many at once
        merges = np.array([*self.merge.items()], np.int64).reshape(-1, 2)
        self.pairs, found = merges[merges[:, 0].argsort()].T.copy() if len(merges) else np.array([[-1], [NEVER << 32]])
        self.pair_ranks = found >> 32
        self.singles, self.firsts, self.results = (np.array(x, np.int64) for x in (self.single, self.first, self.merged))

    def _lookahead(self) -> int:
        """Bytes after a position that can still move the token boundaries before it.

        A difference in the text to the right moves left only by merges of
        ever higher rank: a merge (u, v) depends on whether v was left whole,
        which an earlier merge can prevent that starts with v, or with a
        token that ends v's parts, or that lies inside v. The longest such
        chain, in bytes, follows from one pass over the merges by rank.
        """
        size = [len(b) for b in self.bytes_of]
        right: dict[int, int] = {}
        inside: dict[int, int] = {}
        longest: dict[int, int] = {}  # by left part, over the merges so far
        most = 1
        for pair, merged in self.merge.items():
            u, v, new = pair >> 32, pair & 0xFFFFFFFF, merged & 0xFFFFFFFF
            reach, x = 0, v
            while x is not None:
                reach, x = max(reach, longest.get(x, 0)), right.get(x)
            need = max(size[v] + reach, inside.get(v, 0))
            longest[u] = max(longest.get(u, 0), need)
            inside[new] = max(inside.get(new, 0), inside.get(u, 0), size[u] + need, size[u] + inside.get(v, 0))
            right[new] = v
            most = max(most, need)
        return most

    def encode_word(self, data: bytes) -> list[int]:
        """Merge the bytes of one word, the lowest rank first and from the left."""
        if len(data) > LONG_WORD:
            return self._encode_long(data)
        table, merged, single, first = self.ranks, self.merged, self.single, self.first
        parts = [single[b] for b in data]
        ranks = [first[a << 8 | b] for a, b in zip(data, data[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            i = ranks.index(least)
            parts[i] = new = merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = table[parts[i - 1]].get(new, NEVER)
            if i < len(ranks):
                ranks[i] = table[new].get(parts[i + 1], NEVER)
        return parts

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words, one after the other, and where each word's ids begin and end."""
        column = pa.array(words, pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], np.int64, len(words) + 1)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8, bounds[-1])
        out, sizes = np.full(len(data), -1, np.int64), np.diff(bounds)
        for i in np.flatnonzero(sizes > LONG_WORD).tolist():
            ids = self.encode_word(words[i].encode())
            out[bounds[i] : bounds[i] + len(ids)] = ids
        for i in range(0, len(words), WORD_GROUP):
            group = slice(bounds[i], bounds[min(i + WORD_GROUP, len(words))])
            self._merge_group(data[group], sizes[i : i + WORD_GROUP], out[group])
        return out[out >= 0], np.concatenate([[0], np.cumsum(out >= 0)])[bounds]

    def _merge_group(self, data: np.ndarray, sizes: np.ndarray, out: np.ndarray) -> None:
        """Write the ids of words to the places where their bytes begin; long words are left out.

        Every round does the next merge of each word that still has one.
        """
        short = (sizes > 0) & (sizes <= LONG_WORD)
        at, sizes = np.flatnonzero(np.repeat(short, sizes)), sizes[short]
        parts, ranks = self.singles[data[at]], np.full(len(at), NEVER)
        ranks[:-1] = self.firsts[data[at[:-1]].astype(np.int64) << 8 | data[at[1:]]]
        ranks[np.cumsum(sizes) - 1] = NEVER  # nothing merges across the end of a word
        while len(sizes):
            ends = np.cumsum(sizes)
            starts = ends - sizes
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            going = least >> 32 != NEVER
            i, rank = least[going] & 0xFFFFFFFF, least[going] >> 32
            parts[i], ranks[i] = self.results[rank], NEVER
            left, right = i[i > starts[going]], i[i + 2 < ends[going]]
            ranks[left - 1] = self._ranks(parts[left - 1], parts[left])
            ranks[right] = self._ranks(parts[right], parts[right + 2])
            stays = np.repeat(going, sizes)
            out[at[~stays]] = parts[~stays]
            stays[i + 1] = False
            at, parts, ranks, sizes = at[stays], parts[stays], ranks[stays], sizes[going] - 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found], NEVER)

    def _encode_long(self, data: bytes) -> list[int]:
        """The same merges found with a heap, for words too long to search again and again."""
        get, n = self.merge.get, len(data)
        parts: list[int | None] = [self.single[b] for b in data]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i) for i in range(n - 1) if (m := get(parts[i] << 32 | parts[i + 1]))]
        heapq.heapify(heap)
        while heap:
            merge, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or get(parts[i] << 32 | parts[j]) != merge:
                continue
            parts[i], parts[j] = merge & 0xFFFFFFFF, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := get(parts[i] << 32 | parts[k]):
                    heapq.heappush(heap, (m, i))
            if (h := before[i]) >= 0 and (m := get(parts[h] << 32 | parts[i])):
                heapq.heappush(heap, (m, h))
        return [p for p in parts if p is not None]


class _Memo(dict):
    """Packed ids of words seen before, with a bound on their number.

    When half the bound is reached, the entries retire to ``older``; those in
    use come back from there, the others are forgotten with the next change.
    ``pieces`` holds words that stood side by side without a space, such as one and its comma.
    """

    def __init__(self, table: MergeTable, lead: str, most: int):
        self.table, self.lead, self.most = table, lead, most
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None and text.isascii() and text.isalpha():
            packed = self._encode(self.lead + text)  # surely one word
        elif packed is None:
            words = WORDS.findall(self.lead + text)
            packed = b"".join(map(self._word, words)) if len(words) > 1 else self._encode(words[0]) if words else b""
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        if len(text) <= 64:
            self[text] = packed
        return packed

    def _encode(self, word: str) -> bytes:
        ids = self.table.encode_word(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """A word with others behind it, such as a comma, is often known by itself."""
        known = self.pieces.get(word) or (self.get(word[len(self.lead) :]) if word.startswith(self.lead) else None)
        if known is None:
            known = self._encode(word)
            if len(self.pieces) >= self.most // 8:
                self.pieces.clear()
            if len(word) <= 64:
                self.pieces[word] = known
        return known


class Encoder:
    """Encodes texts block by block; ids come packed as little-endian 32-bit numbers."""

    def __init__(self, content: bytes, remembered: int = MEMO_ENTRIES):
        self.table = MergeTable(content)
        self.spaced, self.bare = _Memo(self.table, " ", remembered), _Memo(self.table, "", remembered)
        self.special = sorted(self.table.special, key=len, reverse=True)

    def encode(self, text: str) -> bytes:
        return b"".join(self.stream(text[i : i + BLOCK] for i in range(0, len(text), BLOCK)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The same as ``encode`` for each text, but what stands between spaces is encoded once for all of them."""
        plain = [
            len(t) <= BLOCK and t[-1:] != " " and not SPACE_RUN.search(t) and not any(s in t for s in self.special)
            for t in texts
        ]
        halves = [t.partition(" ") for t, p in zip(texts, plain) if p]
        pieces = pc.split_pattern(pa.array([rest for _, space, rest in halves if space], pa.large_string()), " ")
        numbered = pieces.flatten().dictionary_encode()
        words = WORDS.findall("".join([" " + p for p in numbered.dictionary.to_numpy(zero_copy_only=False)]))
        ids, bounds = self.table.encode_words(words)
        # Each piece begins with the word that has its space
        bounds = bounds[[*(i for i, word in enumerate(words) if word[0] == " "), len(words)]]
        which = numbered.indices.to_numpy()
        starts, sizes = bounds[which], np.diff(bounds)[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        packed = ids.astype("<u4")[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        places = (4 * ends[pieces.offsets.to_numpy()]).tolist()
        tails = (packed[a:b] for a, b in zip(places, places[1:]))
        short = ((self.bare[first] if first else b"") + (next(tails) if space else b"") for first, space, _ in halves)
        return [next(short) if p else self.encode(t) for t, p in zip(texts, plain)]

    def stream(self, blocks: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of a text that arrives in blocks of any size, each id once it is final."""
        segment, held = _Segment(self), ""
        for block in blocks:
            held += block
            while found := min(((at, -len(s), s) for s in self.special if (at := held.find(s)) >= 0), default=None):
                at, _, special = found
                yield segment.feed(held[:at])
                yield segment.finish()
                yield self.table.special[special].to_bytes(4, "little")
                segment, held = _Segment(self), held[at + len(special) :]
            keep = max((k for s in self.special for k in range(1, len(s)) if held.endswith(s[:k])), default=0)
            yield segment.feed(held[: len(held) - keep])
            held = held[len(held) - keep :]
        yield segment.feed(held)
        yield segment.finish()


class _Segment:
    """Transducer state between two special tokens: text not yet cut, and a word that is still open."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.text = encoder, ""
        self.open: regex.Pattern | None = None
        self.word = b""

    def feed(self, text: str) -> bytes:
        self.text += text
        out = []
        if self.open:
            out.append(self._extend())
        if not self.open and self.text:
            # A space before a letter or sign always begins a word.
            cut = self.text.rfind(" ", 0, len(self.text) - 1)
            while cut > 0 and self.text[cut + 1].isspace():
                cut = self.text.rfind(" ", 0, cut)
            if cut > 0:
                out.append(self._whole(self.text[:cut]))
                self.text = self.text[cut:]
            if len(self.text) > BLOCK:
                out.append(self._words())
        return b"".join(out)

    def finish(self) -> bytes:
        """The rest of the segment, now that nothing follows."""
        if self.open is SPACES:
            self.word, self.text = self.word + self.text.encode(), ""
        out = self._close() if self.open else b""
        rest, self.text = self.text, ""
        return out + self._whole(rest)

    def _whole(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACE_RUN.search(text) or len(text) > 2 * BLOCK:
            return b"".join(map(self.encoder.bare.__getitem__, WORDS.findall(text)))
        first, *rest = text.split(" ")
        return (self.encoder.bare[first] if first else b"") + b"".join(map(self.encoder.spaced.__getitem__, rest))

    def _words(self) -> bytes:
        """Cut a long text without usable spaces; its last word may stay open."""
        out, at = [], 0
        for m in WORDS.finditer(self.text):
            if m.end() == len(self.text) or m.start() + 3 > len(self.text):
                break  # more text could lengthen it or make it an ending such as 're
            out.append(self.encoder.bare[m[0]])
            at = m.end()
        self.text = self.text[at:]
        if len(self.text) > BLOCK // 2:
            last = self.text[-1]
            self.open = next((c for c in CONTINUES if c.match(last)), SPACES)
            if self.open is not SPACES:
                self.word, self.text = self.text.encode(), ""
            out.append(self._extend())
        return b"".join(out)

    def _extend(self) -> bytes:
        """Move what belongs to the open word out of the text; emit its final tokens."""
        end = m.end() if (m := self.open.match(self.text)) else 0
        ended = end < len(self.text)
        if self.open is SPACES:  # the last space may yet begin the next word
            end = max(0, end - 1)
        self.word += self.text[:end].encode()
        self.text = self.text[end:]
        if ended:
            return self._close()
        if len(self.word) <= self.encoder.table.lookahead + BLOCK:
            return b""
        ids, size, final, kept = self.encoder.table.encode_word(self.word), 0, [], len(self.word) - self.encoder.table.lookahead
        for i in ids:
            if size + len(self.encoder.table.bytes_of[i]) > kept:
                break
            size += len(self.encoder.table.bytes_of[i])
            final.append(i)
        self.word = self.word[size:]
        return np.array(final, "<u4").tobytes()

    def _close(self) -> bytes:
        ids, self.word, self.open = self.encoder.table.encode_word(self.word), b"", None
        return np.array(ids, "<u4").tobytes()


def decode_ids(table: MergeTable, ids: np.ndarray) -> str:
    """Text of token ids; byte runs that are no UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    get = table.bytes_of.__getitem__
    parts = [machine.decode(b"".join(map(get, ids[i : i + BLOCK].tolist()))) for i in range(0, len(ids), BLOCK)]
    return "".join([*parts, machine.decode(b"", True)])


@functools.lru_cache(maxsize=2)
def encoder_for(content: bytes, remembered: int = MEMO_ENTRIES) -> Encoder:
    """One encoder per Python worker and tokenizer, so its memo of ``remembered`` words serves all tasks."""
    return Encoder(content, remembered)


def read_tokenizer(path: str) -> bytes:
    """Content of a tokenizer file; tasks get it with their code, not by path."""
    with open(path, "rb") as f:
        return f.read()


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the two columns ``id`` and ``text``, with null texts as empty ones."""
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def encode_documents(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``(id_col, ids array<int>, decoded string)``.

    One row per input row, repeated rows included. Null and empty texts have
    no ids and decode to an empty text. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            for part in small_batches(batch):
                packed = [encoder.encode(t) for t in part.column("text").to_pylist()]
                ids = [np.frombuffer(p, "<u4") for p in packed]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.ListArray.from_arrays(pa.array(ends), values),
                        pa.array([decode_ids(encoder.table, i) for i in ids], pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )

    rows = keyed_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def small_batches(batch: pa.RecordBatch, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text, or one longer text."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)

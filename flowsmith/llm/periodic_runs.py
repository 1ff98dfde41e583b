"""Periodic runs in texts: stretches of words that repeat at least four times in a row.

Two places ``q`` words apart that agree over a long stretch betray a run of period ``q``. Such pairs
are looked for on a grid that gets coarser with the period, so a text of n words has about n log n
of them. How far two places agree is answered from few sorted suffixes: only those at the positions
of a difference cover are sorted. From any two places, both reach such positions after the same few
words, and a range minimum over the sorted suffixes tells the rest.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsmith.llm.bpe import keyed_texts, small_batches

# Every difference modulo CYCLE is one between two members of COVER.
CYCLE, COVER = 13, (0, 1, 3, 9)
TIMES = 4  # periods that a run holds at least
LEAST = 6  # words that a run holds at least
PAIRS = 1 << 21  # grid pairs compared together

RUN = "struct<start: long, length: long, period: long>"


class CommonPrefixes:
    """Answers how many words two places of a sequence have in common.

    The sequence must end in a number that occurs nowhere else in it.
    """

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        # Past its end the sequence goes on in numbers that differ from all others.
        self.words = np.concatenate((words, words.max() + 1 + np.arange(2 * CYCLE)))
        # For each residue of i and of j - i, the steps to the next positions that are both in the cover.
        i, apart, step = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
        covered = np.isin(np.arange(CYCLE), COVER)
        self.steps = (covered[(i + step) % CYCLE] & covered[(i + apart + step) % CYCLE]).argmax(axis=2)
        sampled = [np.arange(c, self.n + CYCLE, CYCLE) for c in COVER]
        self.base = np.zeros(CYCLE, np.int64)
        self.base[list(COVER)] = np.cumsum([0, *map(len, sampled[:-1])])
        self._sort(np.concatenate(sampled), np.cumsum(list(map(len, sampled))) - 1)

    def _sort(self, at: np.ndarray, last: np.ndarray) -> None:
        """Rank the sampled suffixes, and keep what neighbours in that order have in common."""
        rank, numbers = _ranks(self.words[at]), self.words.max() + 1
        for k in range(1, CYCLE):
            rank = _ranks(rank * numbers + self.words[at + k])
        # The suffix CYCLE words on is sampled too and lies next to it, so known stretches double in length.
        levels, width, size = [rank], 1, len(at)
        ends = np.repeat(last, np.diff(last, prepend=-1))
        while rank.max() + 1 < size:
            after = np.arange(size) + width
            inside = after <= ends
            following = np.where(inside, rank[np.minimum(after, size - 1)] + 1, 0)
            rank = _ranks(rank * (size + 1) + following)
            levels.append(rank)
            width *= 2
        order = np.argsort(rank)
        self.rank = rank
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(size - 1, np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = (levels[level][np.minimum(a, size - 1)] == levels[level][np.minimum(b, size - 1)]) & (a < size) & (b < size)
            step = same * (1 << level)
            common, a, b = common + step * CYCLE, a + step, b + step
        common = self._compare(at[order[:-1]], at[order[1:]], common, np.full(size - 1, CYCLE))
        self.table = [common]  # minima of 1, 2, 4, ... neighbours
        while (half := 1 << (len(self.table) - 1)) * 2 <= len(common):
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, common: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Add the words that agree after the first ``common`` ones, ``most`` at most."""
        top, going = len(self.words) - 1, most > 0
        added = np.zeros(len(i), np.int64)
        for _ in range(int(most.max(initial=0))):
            x, y = i + common + added, j + common + added
            going &= (added < most) & (self.words[np.minimum(x, top)] == self.words[np.minimum(y, top)]) & (np.maximum(x, y) <= top)
            if not going.any():
                break
            added += going
        return common + added

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words in common from the places ``i`` and ``j``, which differ."""
        step = self.steps[i % CYCLE, (j - i) % CYCLE]
        common = self._compare(i, j, np.zeros(len(i), np.int64), step)
        open_ = np.flatnonzero(common == step)
        x, y = i[open_] + step[open_], j[open_] + step[open_]
        a, b = self.rank[self.base[x % CYCLE] + x // CYCLE], self.rank[self.base[y % CYCLE] + y // CYCLE]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            some = level == k
            row = self.table[k]
            common[open_[some]] += np.minimum(row[low[some]], row[high[some] - (1 << k)])
        return common


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Place of each key among the distinct ones in order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
    return out


def grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i`` and periods ``q`` that meet every run of texts at ``starts`` with so many words.

    A run of period q agrees with itself q words on over 3 q words at least, so every 3 q-th place is enough.
    """
    periods = sizes // TIMES
    text = np.repeat(np.arange(len(sizes)), periods)
    q = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    apart = (TIMES - 1) * q
    count = -(-(sizes[text] - q) // apart)
    ends = np.cumsum(count)
    at = 0
    while at < len(q):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
        some = np.repeat(np.arange(at, to), count[at:to])
        nth = np.arange(len(some)) - np.repeat(ends[at:to] - count[at:to] - (ends[at - 1] if at else 0), count[at:to])
        yield starts[text[some]] + nth * apart[some], q[some]
        at = to


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of each text, given as word numbers from 0: rows of start, length and period, in that order.

    Only texts in which two neighbouring grid words recur at the same distance get their suffixes sorted.
    """
    none = np.empty((0, 3), np.int64)
    found = [none] * len(texts)
    asked = [k for k, t in enumerate(texts) if len(t) >= LEAST]
    if not asked:
        return found
    words, starts, sizes = _joined([texts[k] for k in asked])
    some: list[tuple[np.ndarray, np.ndarray]] = []
    for i, q in grid(starts, sizes):
        hit = words[i] == words[i + q]
        i, q = i[hit], q[hit]
        near = (words[i + 1] == words[i + q + 1]) | (words[i - 1] == words[i + q - 1])
        some.append((i[near], q[near]))
    places, periods = (np.concatenate(x) for x in zip(*some))
    if not len(places):
        return found
    owner = np.searchsorted(starts, places, "right") - 1
    kept = np.unique(owner)
    # The texts without such a pair are left out from here on.
    words, begins, _ = _joined([texts[asked[k]] for k in kept])
    place = np.searchsorted(kept, owner)
    i = places - starts[owner] + begins[place]
    forward, backward = CommonPrefixes(words), CommonPrefixes(words[::-1])
    last = len(words) - 1
    after, before = forward(i, i + periods), backward(last - i, last - i - periods) - 1
    length = before + after + periods
    long = length >= np.maximum(LEAST, TIMES * periods)
    runs = np.stack((place, i - before - begins[place], length, periods), axis=1)[long]
    # A run met at several places, or at a multiple of its period, is one run.
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[first]
    cuts = np.searchsorted(runs[:, 0], np.arange(len(kept) + 1))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        of_text = runs[a:b, 1:]
        found[asked[kept[k]]] = of_text[np.lexsort((of_text[:, 2], of_text[:, 0]))]
    return found


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one sequence with a number of its own before, between and after them; their starts and sizes."""
    sizes = np.array([len(t) for t in texts])
    own = max(int(t.max()) for t in texts) + 1
    parts = [np.array([own])]
    for k, t in enumerate(texts):
        parts += [t, np.array([own + k + 1])]
    return np.concatenate(parts), np.cumsum(sizes + 1) - sizes, sizes


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without repeats: of each run, the words after its first period go."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return list(itertools.compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def strongest(runs: np.ndarray) -> tuple[int, int, int] | None:
    """The run with the most periods; of equal ones the first, then that with the shortest period."""
    rows = [tuple(map(int, r)) for r in runs]
    # With 64 more bits, different quotients of numbers below 2**32 stay different.
    return min(rows, key=lambda r: (-((r[1] << 64) // r[2]), r[0], r[2]), default=None)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text: ``(id_col, runs, strongest, collapsed)``.

    Words end at ASCII white space and count from 0. ``runs`` holds start, length and (smallest) period
    of every stretch of at least 6 words and 4 periods that can't be made longer, by start and period.
    ``strongest`` is the one with the most periods, or null. ``collapsed`` is the text with each run cut
    down to its first period, its words joined by single spaces. Null and blank texts have no
    runs and collapse to an empty text. Repeated rows are judged each for itself; other columns are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
        for batch in batches:
            for part in small_batches(batch):
                number: dict[bytes, int] = defaultdict(itertools.count().__next__)
                texts = [t.encode().split() for t in part.column("text").to_pylist()]
                found = find_runs([np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts])
                best = [strongest(r) for r in found]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                every = np.concatenate(found) if found else np.empty((0, 3), np.int64)
                fields = [pa.array(np.ascontiguousarray(every[:, k])) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(kind))),
                        pa.array([b and dict(zip(("start", "length", "period"), b)) for b in best], kind),
                        pa.array([b" ".join(collapse(t, r)).decode() for t, r in zip(texts, found)], pa.string()),
                    ],
                    ["id", "runs", "strongest", "collapsed"],
                )

    rows = keyed_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(judge, f"id {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string")
    return found.withColumnRenamed("id", id_col)

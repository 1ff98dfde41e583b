"""Token counts by section, from one encoding of the whole document.

Encoding sections apart would give other tokens than the model sees. Here each
text is encoded once, every token gets its character span, and a merge join of
the sorted spans with the sorted sections says which section a token is in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsmith.llm.bpe import MergeTable, encoder_for, keyed_texts, small_batches

RULES = ("start", "majority")


def line_starts(text: str) -> list[int]:
    """Sections that are lines, each with its line end. They cover the whole text."""
    starts = [0]
    while at := text.find("\n", starts[-1]) + 1:
        starts.append(at)
    if starts[-1] == len(text) and len(starts) > 1:
        starts.pop()
    return starts


def token_spans(sizes: np.ndarray, ids: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one character of each token; a token with part of a character spans it whole."""
    ends = np.cumsum(sizes[ids])
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) == len(text):
        return ends - sizes[ids], ends
    char_of = np.cumsum((data & 0xC0) != 0x80) - 1
    return char_of[ends - sizes[ids]], char_of[ends - 1] + 1


def count_by_section(starts: np.ndarray, first: np.ndarray, last: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ``starts`` are ascending and begin with 0."""
    section = np.searchsorted(starts, first, "right") - 1
    if rule == "majority":
        final = np.searchsorted(starts, last - 1, "right") - 1
        bounds = [*starts.tolist(), 1 << 62]
        for t in np.flatnonzero(final > section):
            shares = [
                min(last[t], bounds[s + 1]) - max(first[t], bounds[s]) for s in range(section[t], final[t] + 1)
            ]
            section[t] += int(np.argmax(shares))
    return np.bincount(section, minlength=len(starts))


def section_token_counts(
    docs: DataFrame,
    tokenizer: bytes,
    sections: Callable[[str], list[int]] = line_starts,
    rule: str = "start",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every section of every document.

    ``sections`` gives the ascending starts of a text's sections, 0 first; the
    default takes lines. A token over a boundary counts once: by ``start`` for
    the section with its first character, by ``majority`` for the one with
    most of its characters, the earlier one at a tie. Returns one row per
    section: ``id_col``, ``section`` (from 0), ``start_char``, ``end_char``,
    ``n_tokens``. The counts of a document add up to its tokens. A null or
    empty text has one section without tokens; repeated rows count each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def sizes_of(table: MergeTable) -> np.ndarray:
        return np.array([len(b) for b in table.bytes_of], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        sizes = sizes_of(encoder.table)
        for batch in batches:
            for part in small_batches(batch):
                row, index, begin, end, counts = [], [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    starts = np.array(sections(text), np.int64)
                    ids = np.frombuffer(encoder.encode(text), "<u4")
                    row.append(np.full(len(starts), i))
                    index.append(np.arange(len(starts)))
                    begin.append(starts)
                    end.append(np.append(starts[1:], len(text)))
                    counts.append(
                        count_by_section(starts, *token_spans(sizes, ids, text), rule)
                        if len(ids)
                        else np.zeros(len(starts), np.int64)
                    )
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (index, begin, end, counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(np.concatenate(row))), *columns],
                    ["id", "section", "start_char", "end_char", "n_tokens"],
                )

    rows = keyed_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, section long, start_char long, end_char long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)

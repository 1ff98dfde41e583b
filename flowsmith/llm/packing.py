"""Harmonic packing of documents into fixed-length training sequences.

A document of n tokens belongs to class ``capacity // n``: that many documents
of the class fill one bin. Every task fills its own bins, so nothing is
shuffled. The space a full bin leaves over is filled by cutting later documents
to measure, which keeps most documents whole and the sequences without padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flowsmith.llm.bpe import MEMO_ENTRIES, encoder_for, keyed_texts, small_batches

ID_BYTES = 4  # ids are packed as little-endian 32-bit numbers


@dataclass
class Piece:
    """A run of one document's tokens."""

    doc: object
    start: int
    tokens: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.tokens) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return (
            Piece(self.doc, self.start, self.tokens[:at], self.doc_tokens),
            Piece(self.doc, self.start + length, self.tokens[at:], self.doc_tokens),
        )


class HarmonicPacker:
    """Open bins of one task. ``add`` and ``finish`` return finished sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.classes: dict[int, list[Piece]] = defaultdict(list)
        self.gaps: list[tuple[int, list[Piece]]] = []  # bins with all their documents and some space left
        self.space = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not len(piece):
            return
        if len(piece) <= self.space:
            yield from self._fill(piece)
            return
        kind = self.capacity // len(piece)
        members = self.classes[kind]
        members.append(piece)
        if len(members) == kind:
            del self.classes[kind]
            gap = self.capacity - sum(map(len, members))
            if gap:
                self.gaps.append((gap, members))
                self.space += gap
            else:
                yield members

    def _fill(self, piece: Piece) -> Iterator[list[Piece]]:
        self.space -= len(piece)
        while len(piece):
            gap, members = self.gaps.pop()
            part, piece = piece.cut(min(gap, len(piece)))
            members.append(part)
            if len(part) == gap:
                yield members
            else:
                self.gaps.append((gap - len(part), members))

    def finish(self) -> Iterator[list[Piece]]:
        """Lay the remaining documents end to end; the last tokens go to sequences of a power of two."""
        rest = [p for _, members in self.gaps for p in members] + [p for m in self.classes.values() for p in m]
        self.classes.clear()
        self.gaps.clear()
        left, room, sequence = sum(map(len, rest)), 0, []
        for piece in rest:
            while len(piece):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part, piece = piece.cut(min(room, len(piece)))
                sequence.append(part)
                room -= len(part)
                left -= len(part)
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    remembered: int = MEMO_ENTRIES,
    text_bytes: int = 12_000_000,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (tokens of its document
    before it), ``length``, ``tokens`` (binary, little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Only the last few
    sequences of a task are shorter than ``capacity``, and their lengths are
    powers of two. A null or empty text is the end id alone. Repeated rows are
    packed each for itself; no rows give no sequences. A task that runs again
    over the same rows gives the same sequences. ``text_bytes`` of text are encoded
    at a time: more takes less time, less takes less memory.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(tokenizer, remembered), HarmonicPacker(capacity)
        end = end_id.to_bytes(ID_BYTES, "little")
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(sequences: Iterator[list[Piece]]) -> None:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((p.doc, p.start, len(p), p.tokens, p.doc_tokens, number, offset))
                    offset += len(p)
                number += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

        fields = None
        for batch in batches:
            fields = fields or [
                pa.field("id", batch.schema.field("id").type),
                *(pa.field(n, pa.int64()) for n in ("start", "length")),
                pa.field("tokens", pa.binary()),
                *(pa.field(n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset")),
            ]
            for part in small_batches(batch, text_bytes):
                for doc, ids in zip(part.column("id").to_pylist(), encoder.encode_all(part.column("text").to_pylist())):
                    tokens = ids + end
                    place(packer.add(Piece(doc, 0, tokens, len(tokens) // ID_BYTES)))
                if rows:
                    yield flush()
        place(packer.finish())
        if rows:
            yield flush()

    rows = keyed_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)

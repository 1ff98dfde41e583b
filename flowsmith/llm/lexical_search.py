"""Ranked full-text search over an inverted index that is kept in segments.

Each segment indexes some megabytes of text by itself, so an index of any size is built without
moving a text. Within a segment, a query adds up its short posting lists first, term by term. The sums
then take part as one more list, with a known largest value, when documents are scored one after another:
lists that can't lift a document into the result by themselves are only consulted for documents that others bring up.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.llm.bpe import keyed_texts, small_batches
from flowsmith.session import lookup_side, materialize

SEGMENT = 24 << 20  # bytes of text indexed together
QUERIES = 1_000  # queries that one task answers from a segment
SHORT = 16  # a list is short if it has at most one in so many documents of its segment
WINDOW = 4_096  # documents scored together

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_FOLDED).split()


class _Segment:
    """Postings gathered from texts until they are written."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict(itertools.count().__next__)
        self.ids: list[pa.Array] = []
        self.sizes: list[int] = []
        self.words: list[np.ndarray] = []
        self.bytes = 0

    def add(self, batch: pa.RecordBatch) -> None:
        self.ids.append(batch.column("id"))
        for text in batch.column("text").to_pylist():
            found = terms(text)
            self.sizes.append(len(found))
            self.words.append(np.fromiter(map(self.number.__getitem__, found), np.int32, len(found)))
            self.bytes += len(text)

    def rows(self, segment: int) -> Iterator[pa.RecordBatch]:
        """A row with all ids and sizes, and a row for each term."""
        names = ["segment", "term", "documents", "words", "places", "uses", "ids"]
        ids, sizes = pa.concat_arrays(self.ids), np.array(self.sizes, np.int64)
        kind = pa.list_(ids.type)
        whole = [segment], [None], [int((sizes > 0).sum())], [int(sizes.sum())], [None], [sizes.tobytes()]
        types = pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids).cast(kind)
        yield pa.RecordBatch.from_arrays([*map(pa.array, whole, types), ids], names)
        if not sizes.sum():
            return
        place = np.repeat(np.arange(len(sizes)), sizes)
        keys, uses = np.unique(np.concatenate(self.words).astype(np.int64) << 32 | place, return_counts=True)
        held = np.bincount(keys >> 32)
        ends = np.concatenate(([0], np.cumsum(held))).astype(np.int32)
        places, uses = (keys & 0xFFFFFFFF).astype("<i4"), uses.astype("<i4")

        def packed(values: np.ndarray) -> pa.Array:
            return pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(4 * ends), pa.py_buffer(values)])

        n = len(held)
        columns = [pa.array(np.full(n, segment)), pa.array(list(self.number), pa.binary()), pa.array(held), pa.nulls(n, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, packed(places), packed(uses), pa.nulls(n, kind)], names)


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every text and keep the index as a table in the shared folder.

    Rows without ``term`` describe a segment: how many documents have terms, how many terms there are in
    all, and each document's id and number of terms. The others are posting lists: in how many ``documents`` of the
    segment the term occurs, where they are, and how often each uses it. Null texts count as empty.
    Repeated rows are documents of their own.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        segment = _Segment()
        for batch in batches:
            for part in small_batches(batch):
                segment.add(part)
                if segment.bytes >= SEGMENT:
                    yield from segment.rows(first)
                    first, segment = first + 1, _Segment()
        if segment.sizes:
            yield from segment.rows(first)

    rows = keyed_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"segment long, term binary, documents long, words long, places binary, uses binary, ids array<{kind}>"
    return materialize(rows.mapInArrow(build, schema), "text-index")


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(query_id, term, uses)``; texts that share an id make one query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t) for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(found)), list(map(len, found)))
            values = pa.array(list(itertools.chain.from_iterable(found)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), values], ["query_id", "term"])

    rows = keyed_texts(queries, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(split, f"query_id {kind}, term binary")
    return found.groupBy("query_id", "term").agg(F.count("*").alias("uses"))


def best_in_segment(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, tie: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents, from lists of ascending places and their scores.

    Equal scores go by ``tie``. Scores are whole numbers above 0.
    """
    sums = np.zeros(documents, np.int64)
    for places, scores in lists:
        if SHORT * len(places) <= documents:
            sums[places] += scores
    touched = np.flatnonzero(sums)
    every = [(touched, sums[touched]), *(x for x in lists if SHORT * len(x[0]) > documents)]
    every = sorted((x for x in every if len(x[0])), key=lambda x: int(x[1].max()))
    reach = np.cumsum([int(scores.max()) for _, scores in every])  # most that a list and those before it can give
    # The sums are parts of scores, so the k-th of them is a first limit.
    least = int(np.partition(sums[touched], -k)[-k]) if len(touched) >= k else 1
    best, best_scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for low in range(0, documents, WINDOW):
        leading = int(np.searchsorted(reach, least))  # documents found only in lists before this one can't reach the limit
        if leading == len(every):
            break
        cuts = [np.searchsorted(places, (low, low + WINDOW)) for places, _ in every[leading:]]
        score = np.zeros(min(WINDOW, documents - low), np.int64)
        for (places, scores), (a, b) in zip(every[leading:], cuts):
            score[places[a:b] - low] += scores[a:b]
        found = np.flatnonzero(score)
        score, found = score[found], found + low
        for n in range(leading - 1, -1, -1):
            hopeful = score + reach[n] >= least
            found, score = found[hopeful], score[hopeful]
            if not len(found):
                break
            places, scores = every[n]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            score = score + np.where(places[at] == found, scores[at], 0)
        hopeful = score >= least
        best, best_scores = np.concatenate((best, found[hopeful])), np.concatenate((best_scores, score[hopeful]))
        order = np.lexsort((tie[best], -best_scores))[:k]
        best, best_scores = best[order], best_scores[order]
        if len(best) == k:
            least = max(least, int(best_scores[-1]))
    return best, best_scores


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for each query: ``(query_id, rank, id, score)``.

    A term that df of N documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))). Each use of it in the query adds that weight
    times a share that grows with its uses in the document, less so in long documents. All but the weight is whole-number arithmetic.
    Documents without a score above 0 are left out; equal scores go by id. Null and blank queries find nothing.
    """
    totals = index.where("term is null").agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
    kind, asked_kind = index.schema["ids"].dataType.elementType.simpleString(), queries.schema[id_col].dataType.simpleString()
    schema = f"query_id {asked_kind}, id {kind}, score long"
    if not totals["words"]:
        return index.sparkSession.createDataFrame([], f"query_id {asked_kind}, rank int, id {kind}, score long")
    n, words = totals
    asked = materialize(query_terms(queries, id_col, text_col), "query-terms")
    blocks = 1 + asked.agg(F.count_distinct("query_id")).first()[0] // QUERIES
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    wanted = asked.select("term").distinct()
    count = wanted.count()
    holders = index.join(lookup_side(wanted, count), "term").groupBy("term").agg(F.sum("documents").alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("holders") + 1)))
    weighed = materialize(asked.join(holders, "term").withColumn("weight", weight * F.col("uses")), "query-weights")

    segments = index.where("term is null").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    in_blocks = weighed.select("block", "term").distinct()
    postings = index.join(lookup_side(in_blocks, in_blocks.count()), "term")
    parts = ["block", "segment", "term", "places", "uses", "ids"]
    lists = postings.select(*parts).union(segments.select(*parts))
    whole = weighed.groupBy("block", "query_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    to_segments = segments.select("block", "segment").join(lookup_side(whole, count, row_bytes=4_096), "block")
    to_segments = to_segments.withColumnsRenamed({"block": "to_block", "segment": "to_segment"})

    def answer(lists: pa.Table, asked: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": asked["query_id"].slice(0, 0), "id": lists["ids"].combine_chunks().flatten().slice(0, 0), "score": pa.array([], pa.int64())})
        known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        about = lists.filter(pc.is_null(lists["term"]))
        sizes = np.frombuffer(about["uses"][0].as_py(), np.int64)
        ids = about["ids"].combine_chunks().flatten()
        tie = np.empty(len(ids), np.int64)
        tie[pc.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
        longer = 75 + 25 * sizes * n // words
        for term, places, uses in zip(*(lists[c].to_pylist() for c in ("term", "places", "uses"))):
            if term is not None:
                at, tf = np.frombuffer(places, "<i4").astype(np.int64), np.frombuffer(uses, "<i4").astype(np.int64)
                known[term] = at, 1_000_000_000 * tf // (1000 * tf + 12 * longer[at])
        out = [empty]
        for query_id, weights in zip(asked["query_id"], asked["terms"].to_pylist()):
            found = [(known[t["term"]][0], t["weight"] * known[t["term"]][1]) for t in weights if t["weight"] and t["term"] in known]
            best, scores = best_in_segment(found, len(sizes), tie, k)
            same = pa.array([query_id.as_py()] * len(best), empty.schema.field("query_id").type)
            out.append(pa.table({"query_id": same, "id": ids.take(pa.array(best)), "score": scores}))
        return pa.concat_tables(out)

    found = lists.groupBy("block", "segment").cogroup(to_segments.groupBy("to_block", "to_segment")).applyInArrow(answer, schema)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

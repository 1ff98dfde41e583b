"""Running a Python function over the texts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from flowsmith.llm.bpe import keyed_texts, small_batches


def map_texts(docs: DataFrame, judge: Callable[[list[str]], list[pa.Array]], fields: dict[str, str], id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``fields`` (name and type), which ``judge`` makes from some texts at a time; null texts are empty.

    Ids go through untouched, whatever their type and whether or not some are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), *judge(part.column("text").to_pylist())], ["id", *fields])

    rows = keyed_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"id {kind}", *map(" ".join, fields.items())])).withColumnRenamed("id", id_col)


"""Capture days delivered as chunked CSV text, one row per physical line.

Each chunk starts with a header line; a copy of it may reappear further down
and is not data. Days may carry different headers, so fields are matched to
columns by name. Column types are inferred per day over every token of the
day in one aggregate, then widened across days (bigint < double < string).
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.labels import RESIDUE_LABEL, RESIDUE_TIMESTAMP
from flowsmith.session import lookup_side

# Tokens read as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
# A bigint token: optional sign, then digits.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
# A double token: decimal number with optional exponent, or an infinity.
DOUBLE_TOKEN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)$"
# Header names that are renamed rather than only normalised.
RENAMED_HEADERS = {"timestamp": "flow_ts"}

# A field after its comma: quoted up to a quote that isn't doubled, or plain.
FIELD = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'
QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"(.*)$'

TYPE_RANK = {"bigint": 0, "double": 1, "string": 2}


def column_name(header_name: str) -> str:
    """Lower-case, runs of non-alphanumerics to '_', trailing '_' removed."""
    name = re.sub(r"[^a-z0-9]+", "_", header_name.lower()).rstrip("_")
    return RENAMED_HEADERS.get(name, name)


def header_fields(header: str) -> list[str]:
    return next(csv.reader([header]), [""])


def fields(line: Column) -> Column:
    """The fields of a CSV line. Quoted ones may hold commas and doubled quotes, but no line breaks."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1),
        lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, QUOTED_FIELD, "$1$2"), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def column_names(header: str) -> list[str]:
    """Column names of a header line; a name that comes again gets a number: ``x``, ``x_1``, ``x_2``."""
    names: list[str] = []
    for name in map(column_name, header_fields(header)):
        repeat = 0
        while (numbered := f"{name}_{repeat}" if repeat else name) in names:
            repeat += 1
        names.append(numbered)
    return names


def merge_orders(orders: list[list[str]]) -> list[str]:
    """Merge column lists keeping each list's relative order.

    A column first seen in a later list is placed right after its predecessor
    in that list (or first, if it has none).
    """
    merged: list[str] = []
    for names in orders:
        for i, name in enumerate(names):
            if name in merged:
                continue
            if i == 0:
                merged.insert(0, name)
            else:
                merged.insert(merged.index(names[i - 1]) + 1, name)
    return merged


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


@dataclass
class ParsedText:
    """Typed rows of text days with their inferred layout."""

    rows: DataFrame  # capture_day, chunk_no, line_no, columns, _present_src_ip and _present_dst_ip if there are such columns
    columns: list[str]  # output column order (without capture_day)
    types: dict[str, str]  # widened type per column
    day_types: list[dict]  # capture_day, column_name, source_name, position, inferred_type, missing_tokens

    def flows(self, row_id: bool = False) -> DataFrame:
        """capture_day then every column in merged order; optionally ``_rid`` last."""
        cols = [F.col("capture_day")] + [F.col(c) for c in self.columns]
        if row_id:
            cols.append(F.xxhash64(F.col("capture_day"), F.col("chunk_no"), F.col("line_no")).alias("_rid"))
        return self.rows.select(*cols)


def chunk_headers(lines: DataFrame) -> DataFrame:
    """(capture_day, chunk_no, header): line 1 of every chunk, trailing CR removed."""
    return lines.where(F.col("line_no") == 1).select("capture_day", "chunk_no", _strip_cr(F.col("line")).alias("header"))


@dataclass
class Headers:
    """The different header lines, first seen first; a line's layout is its header's place in ``texts``."""

    texts: list[str]
    days: dict[str, list[str]]
    chunks: int


def collect_headers(lines: DataFrame) -> Headers:
    """One small aggregate: as many rows as days have different headers."""
    seen = (
        chunk_headers(lines)
        .groupBy("capture_day", "header")
        .agg(F.min("chunk_no").alias("first"), F.count("*").alias("chunks"))
        .collect()
    )
    first_seen: dict[str, tuple] = {}
    days: dict[str, list[str]] = {}
    for r in seen:
        key = (r["capture_day"], r["first"])
        first_seen[r["header"]] = min(first_seen.get(r["header"], key), key)
        days.setdefault(r["capture_day"], []).append(r["header"])
    return Headers(sorted(first_seen, key=first_seen.get), days, sum(r["chunks"] for r in seen))


def data_lines(lines: DataFrame, headers: Headers) -> DataFrame:
    """Lines that are not a copy of their chunk's header, with ``_layout`` and ``_text``.

    Only the number of the header goes with each line. A chunk without a first
    line has no columns, so the job stops with an error.
    """
    texts = F.array(*[F.lit(h) for h in headers.texts]).cast("array<string>")
    layouts = chunk_headers(lines).select(
        "capture_day", "chunk_no", (F.array_position(texts, F.col("header")) - 1).cast("int").alias("_layout")
    )
    message = F.format_string("Chunk %s of %s has no header line", F.col("chunk_no"), F.col("capture_day"))
    is_data = F.when(F.col("_layout").isNull(), F.raise_error(message).cast("boolean")).otherwise(
        F.col("_text") != F.get(texts, F.col("_layout"))
    )
    return (
        lines.join(lookup_side(layouts, headers.chunks), ["capture_day", "chunk_no"], "left")
        .withColumn("_text", _strip_cr(F.col("line")))
        .where(is_data)
    )


def token_place(headers: Headers, name: str) -> Column:
    """Position of column ``name`` in a line of ``data_lines``, or -1."""
    names = map(column_names, headers.texts)
    places = F.array(*[F.lit(n.index(name) if name in n else -1) for n in names]).cast("array<int>")
    return F.get(places, F.col("_layout"))


def count_data_lines(lines: DataFrame) -> DataFrame:
    """(capture_day, flows): data lines that are flows. Only lines that may be header residue are split."""
    headers = collect_headers(lines)

    def holds(name: str, value: str) -> Column:
        place = token_place(headers, name)
        return F.when(place >= 0, F.get(fields(F.col("_text")), place) == value)

    residue = F.when(
        F.col("_text").contains(RESIDUE_TIMESTAMP), holds("label", RESIDUE_LABEL) & holds("flow_ts", RESIDUE_TIMESTAMP)
    )
    flows = data_lines(lines, headers).where(~F.coalesce(residue, F.lit(False)))
    return flows.groupBy("capture_day").agg(F.count("*").alias("flows"))


def parse_text_days(lines: DataFrame) -> ParsedText:
    """Parse chunked CSV lines of any number of days into typed columns.

    A column is ``bigint`` or ``double`` if all its tokens are; one with an integer
    beyond 64 bits stays text, so that no digit is lost.
    """
    headers = collect_headers(lines)
    day_headers = headers.days
    header_names = {h: header_fields(h) for h in headers.texts}
    mapped = {h: column_names(h) for h in headers.texts}
    columns = [c for c in merge_orders([mapped[h] for h in headers.texts]) if c != "capture_day"]

    # Tokens stay in the order of their line: one short array for all columns, missing ones null.
    tokens = data_lines(lines, headers).select(
        "capture_day", "chunk_no", "line_no", "_layout",
        F.transform(fields(F.col("_text")), lambda t: F.when(~t.isin(*MISSING_TOKENS), t)).alias("_tok"),
    )
    if not columns:
        return ParsedText(tokens.select("capture_day", "chunk_no", "line_no"), [], {}, [])
    per_day = token_counts(tokens, [mapped[h] for h in headers.texts])

    types: dict[str, str] = {}
    day_types: list[dict] = []
    for day in sorted(day_headers):
        seen_cols = {}
        for h in sorted(day_headers[day]):
            for pos, (src, name) in enumerate(zip(header_names[h], mapped[h])):
                seen_cols.setdefault(name, (src, pos))
        for name, (src, pos) in seen_cols.items():
            n, integers, doubles, missing = per_day.get((day, name), (0, 0, 0, 0))
            if n and integers == n:
                inferred = "bigint"
            elif n and doubles == n:
                inferred = "double"
            else:
                inferred = "string"
            if n:
                prev = types.get(name)
                if prev is None or TYPE_RANK[inferred] > TYPE_RANK[prev]:
                    types[name] = inferred
            day_types.append(
                {
                    "capture_day": day,
                    "column_name": name,
                    "source_name": src,
                    "position": pos,
                    "inferred_type": inferred,
                    "missing_tokens": missing,
                }
            )
    for c in columns:
        types.setdefault(c, "string")

    typed = []
    for c in columns:
        token = F.get(F.col("_tok"), token_place(headers, c))
        typed.append((token if types[c] == "string" else token.try_cast(types[c])).alias(c))
    present = [(token_place(headers, c) >= 0).alias(f"_present_{c}") for c in ("src_ip", "dst_ip") if c in columns]
    return ParsedText(tokens.select("capture_day", "chunk_no", "line_no", *typed, *present), columns, types, day_types)


def token_counts(tokens: DataFrame, layouts: list[list[str]]) -> dict[tuple[str, str], tuple[int, int, int, int]]:
    """Per day and column: tokens present, those that are a bigint, those that are a double, and missing ones.

    ``tokens`` has an array ``_tok`` per line, whose columns are ``layouts[_layout]``. Each token becomes a
    row, so the work per token stays the same however many columns there are.
    """
    t = F.col("_t")
    fits = F.when(t.try_cast("bigint").isNotNull(), "bigint")
    kind = F.when(t.rlike(INTEGER_TOKEN), fits).when(t.rlike(DOUBLE_TOKEN), "double")
    counted = (
        tokens.select("capture_day", "_layout", F.posexplode("_tok").alias("_place", "_t"))
        .select("capture_day", "_layout", "_place", "_t", kind.alias("_kind"))
        .groupBy("capture_day", "_layout", "_place")
        .agg(
            F.count("*").alias("all"),
            F.count("_t").alias("n"),
            F.count_if(F.col("_kind") == "bigint").alias("i"),
            F.count_if(F.col("_kind").isNotNull()).alias("d"),
        )
        .collect()
    )
    at = {(r["capture_day"], r["_layout"], r["_place"]): r for r in counted}
    found: dict[tuple[str, str], tuple[int, int, int, int]] = {}
    for day, layout in {(d, k) for d, k, _ in at}:
        lines = at[day, layout, 0]["all"]  # every line has a first token, but some end early
        for place, name in enumerate(layouts[layout]):
            r = at.get((day, layout, place))
            here = (r["n"], r["i"], r["d"], lines - r["n"]) if r else (0, 0, 0, lines)
            found[day, name] = tuple(map(sum, zip(found.get((day, name), (0, 0, 0, 0)), here)))
    return found


def read_capture_files(spark, day_files: dict[str, list[str]]) -> DataFrame:
    """Physical lines of capture CSV files on any Hadoop path: capture_day, chunk_no, line_no, line.

    Each file is a chunk (``chunk_no`` is its rank among all files read);
    ``line_no`` is the 1-based physical line number inside the file, so line 1
    is the header. Files are read split by split in parallel. Positions come
    from one small per-split count (lines before a split = sum of the earlier
    splits of its file), so they do not depend on how the files were split.
    Line terminators (LF, CR LF) are removed by the reader.
    """
    from flowsmith.session import lookup_side, materialize

    frames = []
    for day, paths in sorted(day_files.items()):
        scan = spark.read.text(list(paths) if not isinstance(paths, str) else [paths])
        frames.append(
            scan.select(
                F.lit(day).alias("capture_day"),
                F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_id"),
            )
        )
    if not frames:
        return spark.createDataFrame([], "capture_day string, chunk_no long, line_no long, line string")
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    # Row ids are fixed once written, so the split counts and the lines agree.
    raw = materialize(raw, "capture-lines")
    splits = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).collect()
    files = sorted({r["_file"] for r in splits})
    chunk = {f: i for i, f in enumerate(files)}
    offsets, running = [], {}
    for r in sorted(splits, key=lambda r: (r["_file"], r["_block"])):
        before = running.get(r["_file"], 0)
        offsets.append((r["_file"], r["_block"], r["_first"], before, chunk[r["_file"]]))
        running[r["_file"]] = before + r["_n"]
    table = spark.createDataFrame(offsets, "_file string, _block long, _first long, _before long, chunk_no long")
    joined = raw.join(lookup_side(table, len(offsets), row_bytes=1024), ["_file", "_block"], "inner")
    return joined.select(
        "capture_day",
        "chunk_no",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )

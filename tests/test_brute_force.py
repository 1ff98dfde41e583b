"""Distributed jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from flowsmith.functions.draws import uniform_unit
from flowsmith.operators.pools import extract_ipv4
from flowsmith.operators.sampling import capped_sample
from flowsmith.sources.csv_text import MISSING_TOKENS, column_name, parse_text_days

ASCII_IPV4 = re.compile(r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b", re.ASCII)


def test_extraction_matches_python_regex(spark):
    # Random feed-like lines made up for the test.
    rng = random.Random(5)
    alphabet = "0123456789....  #/-:_abé\t"
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    lines += ["1.2.3.4" * k for k in range(1, 50)]
    df = spark.createDataFrame(list(enumerate(lines)), "n long, line string")
    got = {}
    for r in extract_ipv4(df, "line", ["n"]).collect():
        got.setdefault(r["n"], []).append((r["match_no"], r["ip"]))
    for n, line in enumerate(lines):
        assert [ip for _, ip in sorted(got.get(n, []))] == ASCII_IPV4.findall(line), line


def test_sample_equals_full_sort(spark):
    base = spark.range(200_000).select(
        F.lit("file:/t/part-0").alias("_row_file"), F.col("id").alias("_row_pos"), (F.col("id") % 5).alias("v")
    )
    draws = base.select("_row_pos", uniform_unit(9, "sample", F.col("_row_file"), F.col("_row_pos")).alias("u")).collect()
    expected = sorted(r["_row_pos"] for r in sorted(draws, key=lambda r: (r["u"], r["_row_pos"]))[:20_000])
    got = sorted(r[0] for r in capped_sample(base, 20_000, salt=9).select("_row_pos").collect())
    assert got == expected


def _python_parse(rows):
    """Parse chunked CSV lines with the library's documented rules, in plain Python."""
    chunks = {}
    for day, chunk, line_no, line in rows:
        chunks.setdefault((day, chunk), []).append((line_no, line))
    parsed, types = [], {}
    day_tokens = {}
    for (day, _), lines in chunks.items():
        lines.sort()
        header = lines[0][1].removesuffix("\r")
        names = [column_name(h) for h in header.split(",")]
        for _, line in lines:
            text = line.removesuffix("\r")
            if text == header:
                continue
            tokens = text.split(",")
            record = {"capture_day": day}
            for i, name in enumerate(names):
                token = tokens[i] if i < len(tokens) else None
                value = None if token is None or token in MISSING_TOKENS else token
                record[name] = value
                if value is not None:
                    day_tokens.setdefault((day, name), []).append(value)
            parsed.append(record)
    rank = {"bigint": 0, "double": 1, "string": 2}
    for (day, name), tokens in day_tokens.items():
        if all(re.fullmatch(r"[+-]?[0-9]+", t) for t in tokens):
            kind = "bigint"
        elif all(re.fullmatch(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity|inf|Inf)", t) for t in tokens):
            kind = "double"
        else:
            kind = "string"
        if rank[kind] > rank[types.get(name, "bigint")]:
            types[name] = kind
        types.setdefault(name, kind)
    return parsed, types


def test_text_parsing_matches_python(spark, small_tables):
    lines = spark.read.parquet(os.path.join(small_tables, "flow_csv_lines.parquet"))
    expected_rows, expected_types = _python_parse([tuple(r) for r in lines.collect()])
    parsed = parse_text_days(lines)
    assert {c: t for c, t in parsed.types.items() if c in expected_types} == expected_types

    def convert(name, value):
        if value is None:
            return None
        kind = expected_types.get(name, "string")
        if kind == "bigint":
            return int(value)
        if kind == "double":
            return float(value.replace("Infinity", "inf"))
        return value

    want = sorted(
        (tuple(convert(c, r.get(c)) for c in ["capture_day", *parsed.columns]) for r in expected_rows), key=repr
    )
    got = sorted((tuple(r) for r in parsed.flows().collect()), key=repr)
    assert got == want

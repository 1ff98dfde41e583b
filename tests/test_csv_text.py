"""Chunked CSV text: header copies, name alignment, type inference, carriage returns."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from flowsmith.sources.csv_text import column_name, count_data_lines, merge_orders, parse_text_days, token_counts

DAY1 = [
    "Dst Port,Protocol,Timestamp,Flow Byts/s,Hdr Len.1,Label",
    "80,6,15/02/2018 08:25:18,10.5,20,Benign",
    "443,6,15/02/2018 08:25:19,Infinity,20,BENIGN\r",
    "22,6,15/02/2018 08:25:20,NaN,32,Bot",
    "22,6,15/02/2018 08:25:20,NaN,32,Bot",
    "Dst Port,Protocol,Timestamp,Flow Byts/s,Hdr Len.1,Label\r",
    "53,17,15/02/2018 08:25:21,-Infinity,8,",
    "80,6,15/02/2018 08:25:22,NA,20, Benign",
]
DAY2 = [
    "Src IP,Dst Port,Protocol,Timestamp,Flow Byts/s,Label,Extra Col",
    "10.0.0.1,80,6,16/02/2018 08:00:00,1e3,Benign,x",
    ",81,6,16/02/2018 08:00:01,2,DoS,",
]


def _lines(spark):
    # Capture lines made up for the test.
    rows = [("d1", 0, i + 1, line) for i, line in enumerate(DAY1)]
    rows += [("d2", 7, i + 1, line) for i, line in enumerate(DAY2)]
    return spark.createDataFrame(rows, "capture_day string, chunk_no long, line_no long, line string")


def test_names_and_orders():
    assert column_name("Flow Byts/s") == "flow_byts_s"
    assert column_name("Timestamp") == "flow_ts"
    assert column_name("Hdr Len.1") == "hdr_len_1"
    assert column_name("Fwd Seg Size Min ") == "fwd_seg_size_min"
    assert merge_orders([["b", "c"], ["a", "b", "x", "c"]]) == ["a", "b", "x", "c"]


def test_parse_days(spark):
    parsed = parse_text_days(_lines(spark))
    assert parsed.columns == ["src_ip", "dst_port", "protocol", "flow_ts", "flow_byts_s", "hdr_len_1", "label", "extra_col"]
    assert parsed.types == {
        "src_ip": "string", "dst_port": "bigint", "protocol": "bigint", "flow_ts": "string",
        "flow_byts_s": "double", "hdr_len_1": "bigint", "label": "string", "extra_col": "string",
    }
    rows = parsed.flows().collect()
    assert len(rows) == 8
    d1 = [r for r in rows if r["capture_day"] == "d1"]
    assert len(d1) == 6
    assert sorted(r["label"] for r in d1 if r["label"] is not None) == [" Benign", "BENIGN", "Benign", "Bot", "Bot"]
    by_port = {r["dst_port"]: r for r in d1}
    assert by_port[443]["flow_byts_s"] == float("inf")
    assert by_port[53]["flow_byts_s"] == float("-inf") and by_port[53]["label"] is None
    assert by_port[80]["src_ip"] is None
    d2 = sorted((r for r in rows if r["capture_day"] == "d2"), key=lambda r: r["dst_port"])
    assert [r["src_ip"] for r in d2] == ["10.0.0.1", None]
    assert d2[0]["flow_byts_s"] == 1000.0 and d2[0]["hdr_len_1"] is None


def test_inference_report(spark):
    report = {(r["capture_day"], r["column_name"]): r for r in parse_text_days(_lines(spark)).day_types}
    assert report[("d1", "flow_byts_s")]["inferred_type"] == "double"
    assert report[("d1", "flow_byts_s")]["missing_tokens"] == 3
    assert report[("d2", "flow_byts_s")]["inferred_type"] == "double"
    assert report[("d1", "label")]["missing_tokens"] == 1
    assert report[("d2", "src_ip")]["position"] == 0
    assert ("d1", "src_ip") not in report


def test_capture_files_read_like_lines(spark, tmp_path):
    from flowsmith.sources.csv_text import read_capture_files

    # Capture files made up for the test; the first day is split over two files.
    body = [f"{p},6,15/02/2018 08:{i % 60:02d}:00,1.5,20,{'Benign' if i % 3 else 'DoS'}" for i, p in enumerate(range(1000, 4000))]
    header = DAY1[0]
    (tmp_path / "a1.csv").write_text("\n".join([header] + body[:1500]) + "\n")
    (tmp_path / "a2.csv").write_text("\r\n".join([header] + body[1500:] + [header]) + "\r\n")
    (tmp_path / "b.csv").write_text("\n".join(DAY2) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_capture_files(spark, {"d1": [str(tmp_path / "a1.csv"), str(tmp_path / "a2.csv")], "d2": [str(tmp_path / "b.csv")]})
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_chunk = {}
    for r in rows:
        by_chunk.setdefault((r["capture_day"], r["chunk_no"]), []).append((r["line_no"], r["line"]))
    assert len(by_chunk) == 3
    for (day, _), chunk_lines in by_chunk.items():
        numbers = sorted(n for n, _ in chunk_lines)
        assert numbers == list(range(1, len(numbers) + 1))
        assert dict(chunk_lines)[1] == (header if day == "d1" else DAY2[0])
    d1 = sorted((n, line) for (day, _), ls in by_chunk.items() if day == "d1" for n, line in ls)
    assert sorted(line for _, line in d1 if line != header) == sorted(body)
    parsed = parse_text_days(spark.createDataFrame(rows, lines.schema)).flows()
    assert parsed.where("capture_day = 'd1'").count() == 3000


def test_no_digit_or_column_is_lost(spark):
    # Lines made up for the test: a repeated column name, an integer beyond 64 bits and a word like infinity.
    lines = ["Port,Port,Big,Word", "1,2,12345678901234567890,inf", "3,4,5,1.5"]
    table = spark.createDataFrame([("d", 0, i + 1, x) for i, x in enumerate(lines)], "capture_day string, chunk_no long, line_no long, line string")
    parsed = parse_text_days(table)
    assert parsed.types == {"port": "bigint", "port_1": "bigint", "big": "string", "word": "string"}
    rows = sorted(tuple(r) for r in parsed.flows().collect())
    assert rows == [("d", 1, 2, "12345678901234567890", "inf"), ("d", 3, 4, "5", "1.5")]
    assert [tuple(r) for r in count_data_lines(table).collect()] == [("d", 2)]


def test_a_chunk_without_header_is_an_error(spark):
    table = spark.createDataFrame([("d", 0, 1, "a"), ("d", 0, 2, "1"), ("d", 1, 2, "2")], "capture_day string, chunk_no long, line_no long, line string")
    with pytest.raises(PySparkException, match="has no header line"):
        parse_text_days(table)


def test_quoted_fields_keep_their_column(spark):
    # Lines made up for the test.
    lines = [
        'Dst Port,"Note, long",Label',
        '80,"a,b",Benign',
        '22,"say ""hi""",DoS',
        '53,,"Benign"',
        '"443",plain "quote" inside,"Benign"',
        '1,"","x,"',
    ]
    frame = spark.createDataFrame([("d", 1, n, t) for n, t in enumerate(lines, 1)], "capture_day string, chunk_no long, line_no long, line string")
    parsed = parse_text_days(frame)
    assert parsed.types == {"dst_port": "bigint", "note_long": "string", "label": "string"}
    assert {tuple(r)[1:] for r in parsed.flows().collect()} == {
        (80, "a,b", "Benign"), (22, 'say "hi"', "DoS"), (53, None, "Benign"), (443, 'plain "quote" inside', "Benign"), (1, None, "x,"),
    }


def test_tokens_are_counted_by_day_and_column(spark):
    # Split lines made up for the test: two layouts in one day, a short line, and one with a field too many.
    rows = [("d", 0, ["1", None, "x"]), ("d", 0, ["2.5"]), ("d", 1, ["99999999999999999999", "7", "8"]), ("e", 1, ["-3", "4"])]
    tokens = spark.createDataFrame(rows, "capture_day string, _layout int, _tok array<string>")
    assert token_counts(tokens, [["a", "b", "c"], ["b", "a"]]) == {
        ("d", "a"): (3, 2, 3, 0), ("d", "b"): (1, 0, 0, 2), ("d", "c"): (1, 0, 0, 1), ("e", "b"): (1, 1, 1, 0), ("e", "a"): (1, 1, 1, 0),
    }

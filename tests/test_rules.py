"""Attack rule, header residue, feed-line skipping, IPv4 extraction and address forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowsmith.functions import ipv4, labels
from flowsmith.operators.pools import extract_ipv4


def test_attack_rule_ignores_case_but_not_white_space(spark):
    rows = [("Benign",), ("BENIGN",), ("benign",), (" Benign",), ("Benign ",), ("DoS",), (None,), ("Label",)]
    df = spark.createDataFrame(rows, "label string").withColumn("a", labels.is_attack("label"))
    got = {r["label"]: r["a"] for r in df.collect()}
    assert got == {
        "Benign": False, "BENIGN": False, "benign": False, " Benign": True, "Benign ": True,
        "DoS": True, None: True, "Label": True,
    }


def test_no_label_column_means_benign(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long").withColumn("a", labels.is_attack(None))
    assert [r["a"] for r in df.collect()] == [False, False]


def test_header_residue_needs_both_markers(spark):
    rows = [("Label", "Timestamp"), ("Label", "03/11/2025 08:00:00"), ("Benign", "Timestamp"), (None, "Timestamp")]
    df = spark.createDataFrame(rows, "label string, flow_ts string")
    assert labels.drop_header_residue(df).count() == 3


def test_skipped_lines(spark):
    # Feed lines made up for the test.
    lines = ["", "   ", "\t", "\r", "# 4.4.4.4", "\t# 4.4.4.4", "  #x", "5.5.5.5 # was 6.6.6.6", "1.2.3.4", "x # y"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    kept = [r["line"] for r in df.where(~ipv4.is_skipped_line(F.col("line"))).collect()]
    assert kept == ["5.5.5.5 # was 6.6.6.6", "1.2.3.4", "x # y"]


def test_extraction_cases(spark):
    # Feed lines made up for the test.
    cases = {
        "5.5.5.5 # was 6.6.6.6": ["5.5.5.5", "6.6.6.6"],
        "66.249.64.0/27": ["66.249.64.0"],
        "3.3.3.3-3.3.3.9": ["3.3.3.3", "3.3.3.9"],
        "999.1.1.1": ["999.1.1.1"],
        "010.1.1.1": ["010.1.1.1"],
        "1.2.3.4.5": ["1.2.3.4"],
        "::ffff:7.7.7.7": ["7.7.7.7"],
        "v1.2.3.4": [],
        "1234.1.1.1": [],
        "2001:db8::1": [],
        "é1.2.3.4": ["1.2.3.4"],
        "_1.2.3.4": [],
        "  8.8.4.4  \r": ["8.8.4.4"],
    }
    df = spark.createDataFrame([(i, s) for i, s in enumerate(cases)], "n long, line string")
    got = {}
    for r in extract_ipv4(df, "line", ["n"]).collect():
        got.setdefault(r["n"], []).append((r["match_no"], r["ip"]))
    for i, (line, expected) in enumerate(cases.items()):
        assert [ip for _, ip in sorted(got.get(i, []))] == expected, line


def test_private_forms_and_octet_problems(spark):
    rows = ["10.0.0.1", "172.16.5.5", "172.32.0.1", "192.168.255.255", "192.169.0.1", "10.256.0.1", "10.01.2.3"]
    df = spark.createDataFrame([(s,) for s in rows], "ip string").select(
        "ip", ipv4.is_private(F.col("ip")).alias("p"), ipv4.octet_problem(F.col("ip")).alias("q")
    )
    got = {r["ip"]: (r["p"], r["q"]) for r in df.collect()}
    assert got["10.0.0.1"] == (True, None)
    assert got["172.16.5.5"] == (True, None)
    assert got["172.32.0.1"] == (False, None)
    assert got["192.168.255.255"] == (True, None)
    assert got["192.169.0.1"] == (False, None)
    assert got["10.256.0.1"] == (False, "octet_over_255")
    assert got["10.01.2.3"] == (False, "leading_zero")


def test_row_keys_over_several_files(spark, tmp_path):
    from flowsmith.sources.tables import with_row_key

    # Repeated rows made up for the test, spread over several files.
    path = str(tmp_path / "t")
    spark.createDataFrame([("same", 1)] * 300 + [("other", 2)] * 30, "a string, b long").repartition(4).write.parquet(path)
    first = with_row_key(spark.read.parquet(path))
    keys = [r["row_key"] for r in first.collect()]
    assert len(keys) == 330 and len(set(keys)) == 330
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        again = with_row_key(spark.read.parquet(path))
        assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in first.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

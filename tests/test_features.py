"""Constant columns, cleaning, label codes, scaling and the fitted preprocessor."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsmith.operators import features as feat
from flowsmith.operators.models import binary_quality
from flowsmith.operators.sampling import capped_sample
from flowsmith.plans.versions import compare_versions

INF, NAN = float("inf"), float("nan")
SCHEMA = "x double, k long, z long, n double, s string, Label string"
ROWS = [
    (1.0, 7, 0, None, "a", "Benign"),
    (2.0, 7, None, NAN, None, "DoS"),
    (INF, 7, 0, None, "b", None),
    (None, 7, 0, NAN, "a", "Bot"),
]


def test_preprocess_worked_example(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = feat.preprocess(df, label="Label")
    assert out.columns == ["x", "z", "s", "Label"]
    got = [(round(r["x"], 6), r["z"], r["s"], r["Label"]) for r in out.collect()]
    assert sorted(got) == sorted(
        [(0.301511, 0.0, "a", 1), (1.507557, 0.0, "0", 3), (-0.904534, 0.0, "b", 0), (-0.904534, 0.0, "a", 2)]
    )


def test_constant_rule_counts_missing_as_one_value(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(feat.constant_columns(df)) == ["k", "n"]


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert feat.preprocess(empty, label="Label").columns == empty.columns
    one = spark.createDataFrame(ROWS[:1], SCHEMA)
    out = feat.preprocess(one, label="Label")
    assert out.columns == [] and out.count() == 1


def test_fill_and_infinity_rules(spark):
    df = spark.createDataFrame([(None, NAN, INF, None, None)], "a long, b double, c double, s string, t boolean")
    filled = feat.fill_missing(df).first()
    assert tuple(filled) == (0, 0.0, INF, "0", False)
    cleaned = feat.replace_infinite(df).first()
    assert cleaned["c"] == 0.0 and cleaned["a"] is None and cleaned["b"] != cleaned["b"]


def test_label_codes_are_code_point_ranks(spark):
    # Labels made up for the test: case and white space variants.
    labels = [("Benign",), ("BENIGN",), (" Benign",), ("benign",), (None,), ("DoS",), ("Benign",)]
    df = spark.createDataFrame(labels, "label string")
    codes = {(r[0]): r[1] for r in feat.label_encode(df.withColumn("o", F.coalesce("label", F.lit("0")))).select("o", "label").collect()}
    assert codes == {" Benign": 0, "0": 1, "BENIGN": 2, "Benign": 3, "DoS": 4, "benign": 5}


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, 5)], "x double, c long")
    rows = feat.standard_scale(df).collect()
    assert [round(r["x"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_fitted_state_transforms_new_rows(spark):
    train = spark.createDataFrame([(1.0, "a"), (3.0, "b")], "x double, label string")
    model = feat.fit_preprocessor(train)
    plans = {p.name: p for p in model.columns}
    assert plans["x"].action == "scaled" and plans["x"].mean == 2.0 and plans["x"].std == 1.0
    new = spark.createDataFrame([(5.0, "b"), (None, "zzz")], "x double, label string")
    got = [(r["x"], r["label"]) for r in model.transform(new).collect()]
    assert got == [(3.0, 1), (-2.0, None)]


@pytest.mark.parametrize("n, expected", [(None, 4), (0, 4), (3, 3), (4, 4), (5, 4)])
def test_sample_sizes(spark, n, expected):
    df = spark.createDataFrame([(i, "f", i) for i in range(4)], "v long, _row_file string, _row_pos long")
    assert capped_sample(df, n).count() == expected


def test_sample_is_exact_uniform_and_stable(spark):
    base = spark.range(20000).select(
        (F.col("id") % 7).alias("v"), F.lit("file:/t/part-0").alias("_row_file"), F.col("id").alias("_row_pos")
    )
    one = capped_sample(base, 1000, salt=42)
    assert one.count() == 1000
    assert one.select("_row_pos").distinct().count() == 1000
    two = capped_sample(base.repartition(9), 1000, salt=42)
    assert sorted(r[0] for r in one.select("_row_pos").collect()) == sorted(r[0] for r in two.select("_row_pos").collect())
    mean = one.agg(F.avg("_row_pos")).first()[0]
    assert abs(mean - 9999.5) < 4 * 5773 / 1000 ** 0.5


def test_drift_against_fitted_days(spark):
    fitted = spark.createDataFrame([(1.0, 5, 1), (3.0, 5, None)], "x double, c long, n long")
    new = spark.createDataFrame([(4.0, 9, 3), (8.0, 9, 3)], "x double, c long, n long")
    rows = {r["column_name"]: tuple(r)[1:] for r in feat.drift_report(fitted, new).collect()}
    assert rows == {"x": (2.0, 1.0, 6.0, 2.0, 4.0, 2.0), "n": (0.5, 0.5, 3.0, 0.0, 5.0, 0.0)}
    assert feat.drift_report(fitted, new.limit(0)).first()["new_mean"] is None


def test_versions_are_paired_by_value(spark):
    # Flows made up for the test.
    schema, nan = "capture_day string, x double, label string", float("nan")
    a = spark.createDataFrame([("d", nan, "A"), ("d", nan, "A"), ("d", 1.0, None), ("d", 2.0, "B"), ("e", 1.0, "C")], schema)
    b = spark.createDataFrame([("d", nan, "A"), ("d", nan, "Z"), ("d", 1.0, None), ("d", 3.0, "B")], schema)
    assert {tuple(r) for r in compare_versions(a, b).collect()} == {("d", 4, 4, 2, 1, 1, 1), ("e", 1, 0, 0, 0, 1, 0)}


def test_quality_without_predicted_attacks(spark):
    quality = binary_quality(spark.createDataFrame([(0.0, 0.0), (1.0, 0.0)], "y double, prediction double"), "y").first()
    assert tuple(quality) == (2, 0.5, 0.5, None, 0.0)

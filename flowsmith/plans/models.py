"""Jobs that train and evaluate flow classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions import labels as L
from flowsmith.functions import values as V
from flowsmith.operators import features as feat
from flowsmith.operators.models import binary_quality, index_target, odd_landing, train_forest
from flowsmith.plans.enrichment import enriched_typed_days
from flowsmith.session import col
from flowsmith.sources.tables import read_flow_records

# Columns that are not traffic statistics and never serve as model inputs.
NOT_FEATURES = ("label", "capture_day", "src_ip", "dst_ip", "flow_ts", "landed_at", "traffic_class")


def attack_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack versus benign on the preprocessed features; quality on held-out flows (odd landing time)."""
    flows = enriched_typed_days(spark, tables_dir).flows
    features = feat.preprocess(flows, keep=("traffic_class",))
    inputs = [f.name for f in features.schema.fields if V.is_floating(f.dataType) and f.name not in NOT_FEATURES]
    data = features.withColumn("_y", (F.col("traffic_class") == L.ATTACK).cast("double"))
    evaluation = train_forest(data, inputs, "_y", odd_landing())
    return binary_quality(evaluation.predictions, "_y")


def attack_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the attack name of attack flows from their statistics; per-name quality on held-out flows.

    Names are compared in canonical form (lower-case, trimmed); flows without
    a name, or whose name is a spelling of benign, teach nothing and are left
    out. Statistics are cleaned (missing and infinite to 0) before training.
    Flows with an odd landing time are held out.
    """
    flows = L.drop_header_residue(read_flow_records(spark, tables_dir)).where(L.is_attack("label"))
    stats = [f for f in flows.schema.fields if V.is_numeric(f.dataType) and f.name not in NOT_FEATURES]
    cleaned = flows.select(
        L.canonical_label("label").alias("attack_name"),
        "landed_at",
        *[V.cleaned_number(col(f.name), f.dataType).alias(f.name) for f in stats],
    ).where(~F.col("attack_name").isin("", L.BENIGN))
    indexed, names = index_target(cleaned, "attack_name", "_y")
    evaluation = train_forest(indexed, [f.name for f in stats], "_y", odd_landing(), trees=60, depth=10)
    pred = evaluation.predictions
    code_names = spark.createDataFrame(list(enumerate(names)), "code int, attack_name string").withColumn(
        "code", F.col("code").cast("double")
    )
    actual = pred.groupBy(F.col("_y").alias("code")).agg(
        F.count("*").alias("test_rows"), F.count_if(F.col("_y") == F.col("prediction")).alias("correct")
    )
    predicted = pred.groupBy(F.col("prediction").alias("code")).agg(F.count("*").alias("predicted_rows"))
    train_rows = indexed.where(~odd_landing()).groupBy(F.col("_y").alias("code")).agg(F.count("*").alias("train_rows"))
    accuracy = pred.agg(F.try_divide(F.count_if(F.col("_y") == F.col("prediction")), F.count("*")).alias("a")).first()["a"]
    # One row per class name the indexer already holds on the driver.
    return (
        F.broadcast(code_names)
        .join(train_rows, "code", "left")
        .join(actual, "code", "left")
        .join(predicted, "code", "left")
        .select(
            "attack_name",
            F.coalesce(F.col("train_rows"), F.lit(0)).alias("train_rows"),
            F.coalesce(F.col("test_rows"), F.lit(0)).alias("test_rows"),
            F.try_divide("correct", "predicted_rows").alias("precision"),
            F.try_divide("correct", "test_rows").alias("recall"),
            F.lit(accuracy).cast("double").alias("accuracy"),
        )
    )

"""Classifiers over flow features, trained and evaluated with Spark ML."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.session import col, materialize

ROWS_PER_TASK = 250_000  # training rows that one task holds; a forest of 40 trees takes about 400 bytes for each


def training_rows(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and dealt out so that no task holds many more than ``ROWS_PER_TASK``.

    Training reads its rows many times and keeps them in memory unpacked, where a
    part of a well packed file can take more than ten times its size.
    """
    rows = materialize(rows, "training-rows")
    parts = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(parts) if parts > 1 else rows


def odd_landing(landed_at: str = "landed_at") -> Column:
    """True when the landing time in microseconds since 1970-01-01 00:00 is odd."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.pmod(F.timestamp_diff("MICROSECOND", epoch, F.col(landed_at)), F.lit(2)) == 1


@dataclass
class Evaluation:
    predictions: DataFrame  # test rows with columns target (double) and prediction (double)
    model: object


def train_forest(
    data: DataFrame, features: list[str], target: str, held_out: Column, trees: int = 40, depth: int = 8, seed: int = 42
) -> Evaluation:
    """Fit a random forest on the rows where ``held_out`` is false; predict the others."""
    rows = training_rows(data.select(*map(col, features), target, held_out.alias("_test")))
    assembled = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep").transform(rows)
    train = assembled.where(~F.col("_test"))
    test = assembled.where(F.col("_test"))
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol=target, numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.8
    )
    model = forest.fit(train)
    return Evaluation(model.transform(test).select(target, "prediction"), model)


def binary_quality(predictions: DataFrame, target: str) -> DataFrame:
    """test_rows, majority_rate, accuracy, attack_precision, attack_recall (positive class 1.0).

    A rate over no rows is null.
    """
    y, p = F.col(target), F.col("prediction")
    stats = predictions.agg(
        F.count("*").alias("n"),
        F.count_if(y == 1.0).alias("pos"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if(p == 1.0).alias("pred_pos"),
    )
    return stats.select(
        F.col("n").alias("test_rows"),
        F.try_divide(F.greatest(F.col("pos"), F.col("n") - F.col("pos")), F.col("n")).alias("majority_rate"),
        F.try_divide("correct", "n").alias("accuracy"),
        F.try_divide("tp", "pred_pos").alias("attack_precision"),
        F.try_divide("tp", "pos").alias("attack_recall"),
    )


def index_target(data: DataFrame, column: str, out: str) -> tuple[DataFrame, list[str]]:
    """Encode a string target as 0..k-1 doubles (most frequent first); return the names in code order."""
    indexer = StringIndexer(inputCol=column, outputCol=out, handleInvalid="keep").fit(data)
    return indexer.transform(data), list(indexer.labels)

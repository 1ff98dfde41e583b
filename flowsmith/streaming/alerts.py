"""Alerts for suspected attacks among flows that arrive as a stream."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions.labels import drop_header_residue, is_attack
from flowsmith.functions.values import cleaned_number, is_numeric
from flowsmith.operators.models import training_rows
from flowsmith.session import col
from flowsmith.streaming.common import landing_stream, run_to_end

REPORTED = ("flow_ts", "landed_at", "dst_port", "protocol", "label")


def with_inputs(flows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add a cleaned copy of every numeric column; the detector sees nothing else."""
    numbers = {f"_in_{f.name}": cleaned_number(col(f.name), f.dataType) for f in flows.schema.fields if is_numeric(f.dataType)}
    return flows.withColumns(numbers), list(numbers)


def save_detector(flows: DataFrame, path: str, trees: int = 40, depth: int = 8, seed: int = 42) -> None:
    """Fit a random forest on labelled flows and keep it at ``path`` for any number of streams."""
    known, inputs = with_inputs(flows)
    known = training_rows(known.select(*inputs, is_attack("label").cast("double").alias("_attack")))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_attack", numTrees=trees, maxDepth=depth, seed=seed)
    Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_features"), forest]).fit(known).save(path)


def alert_stream(
    spark: SparkSession, source: str, day: str, detector: str, alerts_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Score the flows of ``day`` as they arrive; returns all flows scored so far, with ``alert``.

    The file sink commits each batch once, so a stop and a new start from the same
    checkpoint neither lose nor repeat a flow.
    """
    flows, _ = with_inputs(drop_header_residue(landing_stream(spark, source)).where(F.col("capture_day") == day))
    scored = PipelineModel.load(detector).transform(flows)
    query = (
        scored.select(*REPORTED, (F.col("prediction") == 1).alias("alert"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(alerts_dir)
    )
    run_to_end(query)
    return spark.read.parquet(alerts_dir)

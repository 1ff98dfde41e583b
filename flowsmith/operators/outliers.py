"""How far flows lie from usual traffic, learned without labels."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsmith.functions.values import cleaned_number
from flowsmith.session import col

# Added to the variance along every direction, in units of a column's own variance. Without it,
# directions in which usual flows hardly differ would outweigh all others.
SOFTENING = 0.01


def unusual_flows(flows: DataFrame, out: str = "score") -> DataFrame:
    """Add each flow's distance from the centre of all flows, in standard deviations along uncorrelated directions.

    Only ``bigint`` and ``double`` columns count; null, NaN and infinite values are taken as 0. Values are
    compared by magnitude (logarithms), since traffic figures span many powers of ten. A flow is unusual if a value is
    extreme or if values don't go together as they do in other flows. Flows equal in these columns get equal
    scores. Where all flows are equal, or there is only one, the score is 0.
    """
    counted = [f for f in flows.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]
    numbers = [cleaned_number(col(f.name), f.dataType) for f in counted]
    sizes = flows.withColumn("_sizes", F.array(*[F.signum(x) * F.log1p(F.abs(x)) for x in numbers]))
    spread = sizes.select(*[F.col("_sizes")[i].alias(f"_{i}") for i in range(len(counted))])
    ends = spread.agg(*[F.min(c).alias(f"lo{c}") for c in spread.columns], *[F.max(c).alias(f"hi{c}") for c in spread.columns]).first()
    varied = [i for i in range(len(counted)) if ends[f"lo_{i}"] != ends[f"hi_{i}"]]
    if not varied:
        return sizes.withColumn(out, F.lit(0.0)).drop("_sizes")

    inputs = [f"_size_{i}" for i in varied]
    wide = sizes.withColumns({f"_size_{i}": F.col("_sizes")[i] for i in varied}).drop("_sizes")
    steps = [
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        PCA(k=len(varied), inputCol="_scaled", outputCol="_turned"),
    ]
    model = Pipeline(stages=steps).fit(wide)
    # The scaled columns have variance 1 each, so the directions share a variance of as many as there are columns.
    variances = [max(float(share), 0.0) * len(varied) + SOFTENING for share in model.stages[-1].explainedVariance]
    weights = F.array(*[F.lit(1 / v) for v in variances])
    parts = F.zip_with(vector_to_array("_turned"), weights, lambda x, w: x * x * w)
    distance = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x))
    return model.transform(wide).withColumn(out, F.round(distance, 6)).drop(*inputs, "_raw", "_scaled", "_turned")

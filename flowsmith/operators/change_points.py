"""Hours at which a series of counts changes its level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.session import materialize


def change_points(hourly: DataFrame, key: str, hours: int = 6, least_score: float = 6.0, least_factor: float = 2.0) -> DataFrame:
    """Hours at which the level of ``key`` jumps or drops and stays there for some hours.

    ``hourly`` holds key, hour and flows, one row per hour with traffic. Hours in which no key had traffic were not
    captured and don't count as quiet. At each hour, the ``hours`` captured hours before it are compared with as many
    from it on; near the ends of the capture a side may be shorter, down to half. The score is the difference in standard
    deviations of what an unchanged level would give. An hour counts if its score reaches ``least_score``, the
    level changes by ``least_factor`` or more, and no hour within ``hours`` has a higher score (of equal ones, the first).

    Returns key, changed_at, level_before and level_after (flows an hour) and score (negative for a drop).
    """
    # Read several times below, but counted from the flows just once.
    hourly = materialize(hourly, "hourly-flows")
    # One row per hour of the whole capture, so numbering them in one task is cheap.
    clock = hourly.select("hour").distinct().withColumn("_at", F.row_number().over(Window.orderBy("hour")).cast("long"))
    last = clock.agg(F.max("_at").alias("_last"))
    placed = hourly.join(clock, "hour").select(key, "_at", "flows")
    # A level can change only where there is traffic or right after it.
    ends = placed.select(key, (F.col("_at") + 1).alias("_at"), F.lit(0).cast("long").alias("flows"))
    places = placed.unionByName(ends).groupBy(key, "_at").agg(F.sum("flows").alias("flows"))

    series = Window.partitionBy(key).orderBy("_at")
    before = F.coalesce(F.sum("flows").over(series.rangeBetween(-hours, -1)), F.lit(0))
    after = F.coalesce(F.sum("flows").over(series.rangeBetween(0, hours - 1)), F.lit(0))
    sides = places.crossJoin(F.broadcast(last)).select(
        key, "_at", before.alias("_b"), after.alias("_a"),
        F.least(F.col("_at") - 1, F.lit(hours)).alias("_hb"), F.least(F.col("_last") - F.col("_at") + 1, F.lit(hours)).alias("_ha"),
    ).where((F.least("_hb", "_ha") * 2 >= hours) & (F.col("_b") + F.col("_a") > 0))
    share = F.col("_ha") / (F.col("_hb") + F.col("_ha"))
    flows = F.col("_b") + F.col("_a")
    scored = sides.withColumn("score", (F.col("_a") - flows * share) / F.sqrt(flows * share * (1 - share)))
    near = series.rangeBetween(-hours, hours)
    top = F.max(F.struct(F.abs("score"), -F.col("_at"))).over(near)
    levels = scored.withColumn("_top", -top["col2"]).select(
        key, "_at", "_top", (F.col("_b") / F.col("_hb")).alias("level_before"), (F.col("_a") / F.col("_ha")).alias("level_after"), "score"
    )
    changed = F.greatest("level_before", "level_after") >= least_factor * F.least("level_before", "level_after")
    return levels.where((F.col("_top") == F.col("_at")) & (F.abs("score") >= least_score) & changed).join(clock, "_at").select(
        key, F.col("hour").alias("changed_at"), "level_before", "level_after", "score"
    )

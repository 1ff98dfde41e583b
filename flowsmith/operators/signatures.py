"""Combinations of flow traits that are frequent in an attack, and how surely each gives the attack away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.labels import BENIGN
from flowsmith.session import materialize

VALUES = ("dst_port", "protocol")  # traits with a value
FLAGS = ("fin", "syn", "rst", "psh", "ack")  # traits that a flow has or lacks
TRAITS = (*VALUES, *FLAGS)


def _traits() -> list[Column]:
    """A column per trait: its text, or null if the flow doesn't have it."""
    values = [F.concat(F.lit(f"{name}="), F.col(name)).alias(name) for name in VALUES]
    return values + [F.when(F.col(f"{flag}_flag_cnt") > 0, F.lit(flag)).alias(flag) for flag in FLAGS]


def _combinations(groups: DataFrame, *keys: str) -> DataFrame:
    """Flows per key and combination of one or more traits, whatever further traits the flows have."""
    chosen = F.col("_chosen")  # bit i stands for trait i
    held = reduce(Column.bitwiseOR, [F.when(F.col(t).isNotNull(), 1 << i).otherwise(0) for i, t in enumerate(TRAITS)])
    every = groups.withColumn("_held", held).withColumn("_chosen", F.explode(F.sequence(F.lit(1), F.lit((1 << len(TRAITS)) - 1))))
    pattern = F.concat_ws(" ", *[F.when(chosen.bitwiseAND(1 << i) != 0, F.col(t)) for i, t in enumerate(TRAITS)])
    return every.where(chosen.bitwiseAND(F.col("_held")) == chosen).groupBy(*keys, pattern.alias("pattern")).agg(F.sum("flows").alias("flows"))


def attack_signatures(flows: DataFrame, one_in: int = 10) -> DataFrame:
    """Trait combinations that at least one in ``one_in`` flows of an attack have.

    Returns attack (the label in lower case), pattern, flows, support (share of the attack's flows) and precision
    (share of all flows with these traits, benign and unlabelled ones included, that belong to the attack).

    Flows are first counted by their traits, which leaves a few rows per port however many flows there are. Ports and
    protocols too rare in an attack can't be part of a frequent combination, so they are dropped before combining.
    """
    label = F.lower("label")
    groups = materialize(flows.groupBy(label.alias("attack"), *_traits()).agg(F.count("*").alias("flows")), "flow-traits")
    attacks = groups.where(F.col("attack") != BENIGN)
    totals = attacks.groupBy("attack").agg(F.sum("flows").alias("_all"))
    frequent = F.col("flows") * one_in >= F.col("_all")

    known = attacks.join(totals, "attack")
    for trait in VALUES:
        sharing = F.sum("flows").over(Window.partitionBy("attack", trait))
        known = known.withColumn(trait, F.when(sharing * one_in >= F.col("_all"), F.col(trait)))
    found = _combinations(known, "attack").join(totals, "attack").where(frequent)

    anywhere = groups
    for trait in VALUES:
        wanted = known.select(trait, F.lit(True).alias("_wanted")).where(F.col(trait).isNotNull()).distinct()
        anywhere = anywhere.join(wanted, trait, "left").withColumn(trait, F.when(F.col("_wanted"), F.col(trait))).drop("_wanted")
    anywhere = anywhere.groupBy(*TRAITS).agg(F.sum("flows").alias("flows"))
    having = _combinations(anywhere).withColumnRenamed("flows", "_having")
    return found.join(having, "pattern").select(
        "attack", "pattern", "flows", (F.col("flows") / F.col("_all")).alias("support"), (F.col("flows") / F.col("_having")).alias("precision")
    )

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.hot_keys import join_hot
from flowsmith.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node of ``edges (a, b)``: ``(node, root)``.

    Alternates two steps until nothing changes: every node passes its least
    neighbour to its larger neighbours, then to its smaller ones. Paths
    shrink at least by half, and the number of edges never grows. Each round is
    written to the shared folder, so lost executors cost no earlier round.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := _checksum(edges)) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        # The centre of a large group has a large share of all neighbours.
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count_if(F.col("b") > F.col("a")).alias("n"))
        larger = join_hot(both.where("b > a"), materialize(least, "least-neighbours"), "a", now[0])
        # Joins read each side several times, so every side is written first: nested, their plans would multiply.
        edges = materialize(larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = materialize(edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "least-neighbours")
        joined = join_hot(edges, least, "a", now[0])
        edges = (
            joined.where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
        edges = materialize(edges, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())

"""Embeddings learned from enriched flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsmith.operators.embeddings import address_embeddings
from flowsmith.plans.enrichment import enriched_typed_days


def ip2vec_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A position for every address in the enriched flows; addresses with like traffic lie close together."""
    return address_embeddings(enriched_typed_days(spark, tables_dir).flows)

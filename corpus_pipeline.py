"""Cleans a document table and packs it for training, stage by stage.

Each stage gets what the one before has kept, written as Parquet and read
again, so that a failed run can go on from the last complete stage. A complete
run leaves only its result.

Null texts count as empty. Of rows repeated in full, one stays. Input
columns beyond those of the documents table pass through up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.llm import exact_dedup, packing, queries, secrets, simhash, toxicity
from flowsmith.session import temporary_folders, work_dir
from flowsmith.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject; null texts and repeated rows stay."""
    lexicon = queries.trained_lexicon(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return docs.where(toxicity.score_of(F.col("text"), lexicon) < queries.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.deduplicate(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Ids may be missing or shared by different texts, so rows are told apart by
    id and text together. Of rows that are equal in both, one stays.
    """
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.md5("text").alias("digest"))
    keyed = docs.select(key.alias("row_key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    texts = keyed.select("row_key", "row.text")
    first = simhash.near_duplicates(texts, id_col="row_key").where("row_key <=> component").select("row_key").distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; null texts stay null."""
    text = secrets.masked(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: one row per piece of a document, with its token ids.

    A null text is packed like an empty one, as an end mark alone. Repeated rows are packed each.
    """
    # Python workers keep their memo of words beside what earlier stages have left in memory, so it is kept small.
    return packing.pack_documents(docs, queries.tokenizer_file(), remembered=150_000, text_bytes=4_000_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs, packed = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    with temporary_folders(spark):
        for name, stage in STAGES:
            kept = packed if name == STAGES[-1][0] else work_dir(spark, f"corpus-{name}")
            with temporary_folders(spark):
                stage(spark, docs, sf_dir).write.parquet(kept)
            docs = spark.read.parquet(kept)
    return docs

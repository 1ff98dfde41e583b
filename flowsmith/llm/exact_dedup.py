"""Exact deduplication as a stream with disk-backed state that never expires.

The state keeps, for each digest, the best row seen so far: its id and where its
content lies. Rows that hit a known digest are then compared in full with that
content; a group of very many rows is dealt over several tasks for that. Only
DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.session import materialize, work_dir

WHITE_SPACE = "\t\n\x0b\x0c\r "
PART_ROWS = 1_000  # rows of one group that are judged together
MOST_CROWDED = 100_000  # bound on the groups that are dealt over several tasks
# State on disk, without space set aside in advance for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share this much memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def lasting(docs: DataFrame) -> DataFrame:
    """``docs`` if it reads files directly, else a scan of a copy: only rows in files have a place to point at."""
    try:
        docs.select(docs.metadataColumn("_metadata").getField("row_index"))
        return docs
    except AnalysisException:
        return materialize(docs, "documents")


def placed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as a struct, with id, digest, length and locator (file and position)."""
    at = docs.metadataColumn("_metadata")
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("id"),
        F.sha2(without_space(docs[text_col]), 256).alias("digest"),
        F.coalesce(F.char_length(docs[text_col]), F.lit(0)).alias("length"),
        F.struct(at["file_path"].alias("file"), at["row_index"].alias("position")).alias("locator"),
    )


def land(rows: DataFrame, folder: str) -> None:
    """Append digests, ids and locators to the folder that the stream reads. The texts stay where they are."""
    rows.drop("row").write.mode("append").parquet(folder)


def keep_best(spark: SparkSession, landed: str, heads: str, checkpoint: str) -> DataFrame:
    """Stream the landed rows through keyed state: ``(digest, head, copies)``.

    ``head`` is the longest row, then the smallest id. Rows that arrive later
    continue from the same checkpoint and are judged against all earlier ones.
    """

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(heads)

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        best = F.min(F.struct((-F.col("length")).alias("order"), "id", "locator")).alias("head")
        query = (
            spark.readStream.schema(spark.read.parquet(landed).schema)
            .parquet(landed)
            .groupBy("digest")
            .agg(best, F.count("*").alias("copies"))
            .writeStream.outputMode("update")
            .foreachBatch(save)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    # A digest changed by several batches, or saved twice by a retried one, counts as last saved.
    return spark.read.parquet(heads).groupBy("digest").agg(F.max_by("head", "copies").alias("head"), F.max("copies").alias("copies"))


def crowded_groups(heads: DataFrame) -> DataFrame:
    """Groups too large for one task: ``(digest, parts)``, at most ``MOST_CROWDED`` rows."""
    total = heads.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    part = max(PART_ROWS, math.ceil(total / MOST_CROWDED))
    return materialize(heads.where(F.col("copies") > part).select("digest", F.ceil(F.col("copies") / part).alias("parts")), "crowded-groups")


def in_parts(table: DataFrame, crowded: DataFrame, part: Callable[[Column], Column]) -> DataFrame:
    """Add ``part``, made by a function of the number of parts that the row's group is dealt over."""
    parts = F.coalesce("parts", F.lit(1))
    return table.join(F.broadcast(crowded), "digest", "left").withColumn("part", part(parts)).drop("parts")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every row: which row of its equal texts stays.

    Texts are equal when they are the same without ASCII white space; null
    counts as empty. The row with the most characters stays, then the one with
    the smallest id; of rows repeated in full just one stays. Returns ``row`` (a
    struct of all input columns), ``keep_id``, ``group_size``, ``kept`` and ``digest``
    (SHA-256 of the text without white space). If two texts had the same
    digest but other bytes, the job would stop with an error.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-dedup")
    rows = placed(lasting(docs), id_col, text_col)
    land(rows, f"{folder}/landed")
    heads = keep_best(spark, f"{folder}/landed", f"{folder}/heads", f"{folder}/checkpoint")
    crowded = crowded_groups(heads)

    def in_every_part(table: DataFrame) -> DataFrame:
        return in_parts(table, crowded, lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))

    dealt = in_parts(rows, crowded, lambda parts: F.pmod(F.xxhash64("locator"), parts))
    judged = dealt.join(in_every_part(heads), ["digest", "part"]).select(
        "row",
        F.col("head.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("locator") == F.col("head.locator")).alias("kept"),
        "digest",
        "part",
    )
    hits = heads.where("copies > 1").select("digest", F.col("head.locator").alias("locator"))
    contents = rows.join(hits, ["digest", "locator"]).select("digest", F.col(f"row.`{text_col}`").alias("content"))
    same = without_space(F.col(f"row.`{text_col}`")) == without_space(F.col("content"))
    checked = judged.join(in_every_part(contents), ["digest", "part"], "left").drop("part")
    return checked.withColumn(
        "kept",
        F.when(F.col("kept") | same, F.col("kept")).otherwise(
            F.raise_error(F.concat(F.lit("Different texts have the digest "), "digest")).cast("boolean")
        ),
    ).drop("content")

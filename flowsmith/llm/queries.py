"""The operators applied to whole tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.llm import bpe, exact_dedup, lexical_search, neighbours, packing, periodic_runs, secrets, set_similarity, sharding, simhash, token_counts, toxicity, url_filter
from flowsmith.llm.url_filter import SiteRule
from flowsmith.sources.tables import read_table

TOXIC_FROM = 0.7  # score from which a document counts as toxic
SITE_RULES = [
    SiteRule("org", "/", "allow"),
    SiteRule("example.org", "/es/", "block"),
    SiteRule("example.org", "/en/1", "block"),
    SiteRule("com", "/fr/", "allow"),
    SiteRule("com", "/de/", "block"),
]


def tokenizer_file() -> bytes:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def trained_lexicon(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Lexicon:
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.learn_lexicon(docs, labels.where(~held_out(labels["doc_id"])))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with a verdict."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, trained_lexicon(spark, docs, tables_dir))
    verdict = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", verdict.alias("predicted"), "hits")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their URLs."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def tokens_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in every line of every document."""
    return token_counts.section_token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count, secrets.BASE_KINDS),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    judged = exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"))
    return judged.select("row.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors["vec_id"] % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def run_report(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, with digests of all runs and of the text without repeats."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return periodic_runs.periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[part].alias(part) for part in ("start", "length", "period")],
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def passage_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark passage best."""
    index = lexical_search.index_documents(read_table(spark, tables_dir, "documents"))
    found = lexical_search.search(index, read_table(spark, tables_dir, "benchmark"), id_col="item_id")
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    found = set_similarity.similar_documents(read_table(spark, tables_dir, "documents"), width=4)
    kept = F.col("doc_id") == F.col("component")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), kept.alias("kept"))

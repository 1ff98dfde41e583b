"""All stages in turn over a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder: str, texts: list[str | None]) -> None:
    rows = [(i, t, None, "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("bcdfglmnaeiou", k=6)) for _ in range(500)]
    clean = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    near = clean[0].split()
    near[100] = "changed"
    texts = [*clean, clean[3], clean[3] + "\n", " ".join(near), "you moron, you idiot", clean[5] + " password=abc123 ", None]
    write_tables(spark, str(tmp_path), texts)
    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{i}")
        docs = spark.read.parquet(f"{tmp_path}/stage{i}")
        counts.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == before.dtypes
    assert counts[:2] == [25, 23] and counts[2] == counts[3] <= 23
    masked = spark.read.parquet(f"{tmp_path}/stage3").collect()
    assert {r["doc_id"] for r in masked} >= {*range(1, 3), 4, *range(6, 20)}
    assert all("password" not in (r["text"] or "") and r["n_chars"] == (len(r["text"]) if r["text"] else r["n_chars"]) for r in masked)
    assert {r["doc_id"] for r in docs.collect()} == {r["doc_id"] for r in masked}


def test_keeps_one_near_copy_where_ids_are_shared_or_missing(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("bcdfglmnaeiou", k=6)) for _ in range(500)]
    a, b, c, d = (" ".join(rng.choices(words, k=200)) for _ in range(4))
    # Texts that differ in case only have equal fingerprints.
    rows = [(5, a), (3, b), (5, b.upper()), (None, c), (None, c.upper()), (None, a.upper()), (5, d), (5, d)]
    docs = spark.createDataFrame([(i, t, None, "web", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert kept.dtypes == docs.dtypes
    found = [(r["doc_id"], r["text"].lower()) for r in kept.collect()]
    assert sorted(found, key=repr) == sorted([(5, a), (3, b), (None, c), (5, d)], key=repr)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_an_empty_table(spark, tmp_path, stage):
    write_tables(spark, str(tmp_path), [])
    assert stage[1](spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).count() == 0


def test_a_run_leaves_only_its_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flowsmith.session.shared_root", lambda spark: str(tmp_path / "shared"))
    write_tables(spark, str(tmp_path), ["some words to keep", "some words to keep", "you moron, you idiot", None])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {0, 3}
    assert len(list((tmp_path / "shared" / "flowsmith").iterdir())) == 1


def test_columns_of_any_name_pass_the_near_duplicate_stage(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one text", 7, "x")], "doc_id long, text string, row_key long, row string")
    assert [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()] == [(1, "one text", 7, "x")]

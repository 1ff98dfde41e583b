"""Work folders and their removal."""

from __future__ import annotations

import os

import pytest

from flowsmith.session import materialize, temporary_folders, work_dir


def files_at(folder: str) -> bool:
    return os.path.exists(folder.removeprefix("file:"))


def test_only_folders_of_a_complete_block_go(spark):
    before, kept = materialize(spark.range(3), "before"), work_dir(spark, "kept")
    with temporary_folders(spark):
        outer = work_dir(spark, "outer")
        spark.range(4).write.parquet(outer)
        with temporary_folders(spark):
            inner, unused = work_dir(spark, "inner"), work_dir(spark, "unused")
            spark.range(5).write.parquet(inner)
        assert not files_at(inner) and not files_at(unused) and files_at(outer)
        spark.read.parquet(outer).write.parquet(kept)
    assert not files_at(outer)
    assert (before.count(), spark.read.parquet(kept).count()) == (3, 4)


def test_a_failed_block_leaves_its_folders(spark):
    with pytest.raises(ValueError), temporary_folders(spark):
        folder = work_dir(spark, "failed")
        spark.range(2).write.parquet(folder)
        raise ValueError
    assert files_at(folder)

"""Session helpers: shared work folders and size-checked broadcast joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size at which a lookup table is still broadcast. Pools, label
# vocabularies, day tables and file lists are checked against it before a join;
# larger tables take a shuffle join instead.
BROADCAST_BYTE_LIMIT = 128 << 20

# Work folders made in the innermost open ``temporary_folders`` block of this thread.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder registered on the context. On a local
    master with neither, a private temporary folder is made and registered;
    on a cluster a shared setting is required, because a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowsmith-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    folder = f"{shared_root(spark)}/flowsmith/{purpose}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(folder)
    return folder


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made in the block once it is complete.

    DataFrames built in the block may read those folders, so write what is still
    needed to a place of your own, or to a ``work_dir`` made before the block. A block
    that fails leaves its folders, to look into or to go on from.
    """
    outer = _made.set([])
    try:
        yield
        done = _made.get()
    finally:
        _made.reset(outer)
    for folder in done:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder that this run has made; False if there was none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(path) and files.delete(path, True)


def fits_broadcast(rows: int, row_bytes: int = 64, uses: int = 1) -> bool:
    return rows * row_bytes * uses <= BROADCAST_BYTE_LIMIT


def lookup_side(small: DataFrame, rows: int, row_bytes: int = 64, uses: int = 1) -> DataFrame:
    """Mark ``small`` for broadcast when its counted ``rows`` of at most ``row_bytes`` fit the limit.

    Above the limit the table is returned unhinted and Spark plans a shuffle
    join, so a lookup that grows with the data never floods executor memory.
    ``uses`` tells how often the join will run, as in a stream's batches: each
    run sends the table through the driver again, so all of them share the limit.
    """
    if fits_broadcast(rows, row_bytes, uses):
        return F.broadcast(small)
    # Without the hint, Spark would still broadcast tables below a limit of its own.
    return small if uses == 1 else small.hint("shuffle_hash")


def col(name: str) -> Column:
    """A column reference that is safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return a scan of it.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing it) and, unlike ``checkpoint()``, computes ``df`` only once.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

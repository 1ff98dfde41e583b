"""Named Parquet tables under one folder, with optional row identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.session import lookup_side

# Columns added by ``with_row_position``: the file a row came from and its
# 0-based position in that file. Together they identify a row of a keyless
# table, repeats included, whatever the partitioning of the read.
ROW_FILE = "_row_file"
ROW_POS = "_row_pos"
ROW_ID = "_rid"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def with_row_position(scan: DataFrame) -> DataFrame:
    """Add ``_row_file`` and ``_row_pos`` to a direct file scan, plus ``_rid``.

    ``_rid`` is a 64-bit hash of the position, used to key random draws.
    Must be applied to the scan itself, before any projection.
    """
    return (
        scan.withColumn(ROW_FILE, F.col("_metadata.file_path"))
        .withColumn(ROW_POS, F.col("_metadata.row_index"))
        .withColumn(ROW_ID, F.xxhash64(F.col(ROW_FILE), F.col(ROW_POS)))
    )


def read_flow_records(spark: SparkSession, tables_dir: str, positions: bool = False) -> DataFrame:
    scan = read_table(spark, tables_dir, "flow_records")
    return with_row_position(scan) if positions else scan


def _normal_path(path) :
    return F.regexp_replace(path, r"^file:/+", "file:/")


def with_row_key(scan: DataFrame, out: str = "row_key") -> DataFrame:
    """Add a dense, stable ``bigint`` key to every row of a keyless file scan.

    The key is ``file_ordinal * 2**40 + row_index``: the ordinal is the rank
    of the file's path among the table's files, the row index the row's
    position inside the file. Equal rows get different keys and the keys are
    the same on every read of the same files, however Spark splits them.
    """
    spark = scan.sparkSession
    files = sorted(scan.inputFiles())
    positioned = scan.withColumn("_kf", _normal_path(F.col("_metadata.file_path"))).withColumn(
        "_ki", F.col("_metadata.row_index")
    )
    if len(files) <= 1:
        keyed = positioned.withColumn(out, F.col("_ki"))
    else:
        ordinals = spark.createDataFrame(list(enumerate(files)), "_ko long, _kp string").select(
            "_ko", _normal_path(F.col("_kp")).alias("_kf")
        )
        keyed = positioned.join(lookup_side(ordinals, len(files), row_bytes=1024), "_kf", "left").withColumn(
            out, F.col("_ko") * F.lit(1 << 40) + F.col("_ki")
        )
    return keyed.drop("_kf", "_ki", "_ko")

"""Capture days and feed snapshots delivered as files in a landing folder.

The flows of a day lie at ``<folder>/<capture_day>/<file_name>``, with the file
name from the day catalog. The snapshot of a feed lies at the location it was
fetched from, without the scheme: ``<folder>/feeds.example.net/benign/a.ipv4``.
Each may be one file or a folder of parts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.sources.csv_text import read_capture_files
from flowsmith.sources.days import NONE, TEXT, FlowSources


@dataclass
class Landing:
    """What a landing folder holds, and what it should hold but doesn't."""

    sources: FlowSources
    feed_lines: DataFrame
    skipped: list[tuple[str, str, str]]  # 'day' or 'feed', its name, the path without a readable file


def day_path(folder: str, capture_day: str, file_name: str) -> str:
    return f"{folder.rstrip('/')}/{capture_day}/{file_name}"


def snapshot_path(folder: str, location: str) -> str:
    return f"{folder.rstrip('/')}/{location.rpartition('://')[2].lstrip('/')}"


def text_at(spark: SparkSession, path: str) -> DataFrame | None:
    """A scan of the lines at ``path``, or None if nothing is there."""
    try:
        return spark.read.text(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_landing(catalog: DataFrame, registry: DataFrame, folder: str) -> Landing:
    """Find the files of every catalogued day and enabled feed.

    The returned sources treat each day with a file as a text day. A day without
    a file, or with an empty one, has no source; a feed without a file has no lines.
    """
    spark, skipped = catalog.sparkSession, []
    days = {r["capture_day"]: day_path(folder, r["capture_day"], r["file_name"]) for r in catalog.collect()}
    lines = read_capture_files(spark, {day: [path] for day, path in days.items() if text_at(spark, path) is not None})
    found = {r["capture_day"] for r in lines.select("capture_day").distinct().collect()}
    skipped += [("day", day, path) for day, path in days.items() if day not in found]

    snapshots = []
    for feed in registry.where("enabled").collect():
        path = snapshot_path(folder, feed["location"])
        scan = text_at(spark, path)
        if scan is None:
            skipped.append(("feed", feed["feed_name"], path))
        else:
            number = F.monotonically_increasing_id() + 1
            snapshots.append(scan.select(F.lit(feed["feed_name"]).alias("feed_name"), number.alias("line_no"), F.col("value").alias("line")))
    none = spark.createDataFrame([], "feed_name string, line_no long, line string")
    forms = [(day, TEXT if day in found else NONE) for day in days]
    return Landing(
        FlowSources(spark.createDataFrame(forms, "capture_day string, source_form string"), text=lines),
        reduce(DataFrame.unionByName, snapshots, none),
        skipped,
    )

"""Command-line run: ingest days into a store, preprocess the flows or a sample, print the counts.

    spark-submit -m flowsmith --tables /data/tables --store s3a://bucket/flows \\
        [--landing FOLDER] [--days DAY ...] [--force] [--sample ROWS] [--salt 42] [--features OUT]

With ``--landing``, flows and feed lines come from CSV and snapshot files in that folder. Without ``--days`` every typed and text day of the catalog is requested.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from flowsmith.plans.capture_folder import load_folder
from flowsmith.plans.features import write_feature_snapshot
from flowsmith.plans.ingest import DEFAULT_SALT, load_pools, load_sources
from flowsmith.plans.runs import command_line_run
from flowsmith.session import temporary_folders
from flowsmith.sources.days import TEXT, TYPED
from flowsmith.sources.store import DayStore


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="flowsmith")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--store", required=True, help="root of the day store")
    parser.add_argument("--landing", default=None, help="folder with capture CSV files and feed snapshots, read instead of the tables")
    parser.add_argument("--days", nargs="+", default=None)
    parser.add_argument("--force", action="store_true")
    parser.add_argument("--sample", type=int, default=None, help="preprocess a uniform sample of this many rows; all rows by default")
    parser.add_argument("--salt", type=int, default=DEFAULT_SALT)
    parser.add_argument("--features", default=None, help="where to write the features, split by day")
    args = parser.parse_args(argv)

    # No web UI: a batch run needs no listening port; use the event log for stage times.
    spark = SparkSession.builder.appName("flowsmith").config("spark.ui.enabled", "false").getOrCreate()
    with temporary_folders(spark):
        if args.landing:
            sources, pools = load_folder(spark, args.tables, args.landing)
        else:
            sources, pools = load_sources(spark, args.tables), load_pools(spark, args.tables)
        days = args.days or sorted(d for d, form in sources.forms().items() if form in (TYPED, TEXT))
        report = command_line_run(sources, pools, DayStore(spark, args.store), days, args.force, args.sample, args.salt)
        if args.features and report.features is not None:
            write_feature_snapshot(report.features, args.features)
    for name, value in report.counts.items():
        print(f"{name}: {value}")
    return report.counts


if __name__ == "__main__":
    main()

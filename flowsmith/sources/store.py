"""The per-day store of enriched flows, split by traffic class.

Layout under the store root::

    runs/run=<run_id>/capture_day=<day>/traffic_class=<benign|attack>/part-*.parquet
    markers/part-*.parquet        append-only log of what has been written completely

Every write goes to a new run folder, and its markers are appended only then, so an interrupted one leaves an
unmarked run that readers ignore. There are these kinds of runs:

* A *build* holds a whole day. The latest one with both classes replaces what the day held before. A *base* does the
  same but lets earlier additions stay.
* An *addition*, such as a stream's batch, joins what its days hold.
* A *merge* holds the rows of other runs in fewer files, or with new addresses. It stands in for them as long as all of them still count.

A reader decides once which runs it reads. Nothing is overwritten, so it can finish on those files whatever is written
meanwhile. A day is *stored* once it has a build; additions alone can be read but don't keep a day from being built.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsmith.functions.labels import ATTACK, BENIGN
from flowsmith.session import remove_folder
from flowsmith.sources.tables import ROW_FILE, ROW_ID, ROW_POS, with_row_position

CLASSES = (BENIGN, ATTACK)
PARTITIONS = ("capture_day", "traffic_class")
BUILD, BASE, ADDITION, MERGE = "build", "base", "addition", "merge"
STREAM_RUN = "stream-"  # begins the names of runs that a stream has added
FILE_BYTES = 128 << 20  # size from which the rows of a day and class are merged into more than one file
# The parts of a file's path that differ between builds of the same day.
UNSTABLE_NAME = r"^.*/runs/run=[^/]+/|-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("capture_day", T.StringType()),
        T.StructField("traffic_class", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("draw_salt", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),  # null for a build
        T.StructField("merged", T.ArrayType(T.StringType())),  # runs that this one stands in for
        T.StructField("fields", T.StringType()),  # schema of the data columns, as JSON
    ]
)


# What Spark's partition writer escapes in folder names, besides control characters.
ESCAPED = "\"#%'*/:=?\\{[]^\x7f"


def folder_name(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c in ESCAPED or c < " " else c for c in value)


def new_run_id() -> str:
    """Sortable, unique id of one write."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Written:
    """A run whose files are written, with its rows per (day, class)."""

    run_id: str
    fields: str
    counts: dict[tuple[str, str], int]


class DayStore:
    """Read and write the day store rooted at ``root`` (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new`` marks a root known to be empty: its marker log is started right away."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.own_runs: set[str] = set()  # written through this object
        if new:
            self.record_markers(spark.createDataFrame([], MARKER_SCHEMA))

    @property
    def markers_path(self) -> str:
        return f"{self.root}/markers"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/run={folder_name(run_id)}"

    def day_path(self, run_id: str, day: str) -> str:
        return f"{self.run_path(run_id)}/capture_day={folder_name(day)}"

    # -- markers -------------------------------------------------------------
    def markers(self) -> DataFrame:
        try:
            return self.spark.read.schema(MARKER_SCHEMA).parquet(self.markers_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        # A new store: start its marker log empty so later reads find it.
        empty = self.spark.createDataFrame([], MARKER_SCHEMA)
        self.record_markers(empty)
        return empty

    def record_markers(self, markers: DataFrame) -> None:
        """Append completion markers (columns of ``MARKER_SCHEMA``; the last three may be absent)."""
        known = [F.col(f.name) if f.name in markers.columns else F.lit(None) for f in MARKER_SCHEMA.fields]
        rows = markers.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(known, MARKER_SCHEMA.fields)])
        rows.coalesce(1).write.mode("append").parquet(self.markers_path)

    def stored_days(self) -> dict[str, dict]:
        """What a reader finds per day: capture_day -> draw_salt, written_at, rows per class, ``complete`` and ``runs``.

        ``complete`` is False for days that have only additions. The salt is that of the build.
        """
        def of(cls: str) -> Column:
            return F.max(F.when(F.col("traffic_class") == cls, F.struct("rows")))

        runs = self.markers().where("completed").groupBy("capture_day", "run_id").agg(
            F.max("written_at").alias("written_at"), F.max_by("draw_salt", "written_at").alias("draw_salt"),
            of(BENIGN).alias(BENIGN), of(ATTACK).alias(ATTACK),
            F.coalesce(F.first("kind"), F.lit(BUILD)).alias("kind"), F.first("merged").alias("merged"), F.first("fields").alias("fields"),
        )
        by_day: dict[str, list] = {}
        for run in runs.collect():
            by_day.setdefault(run["capture_day"], []).append(run)
        found = {day: self._version(sorted(runs, key=lambda r: (r["written_at"], r["run_id"]))) for day, runs in by_day.items()}
        return {day: version for day, version in found.items() if version}

    @staticmethod
    def _version(runs: list) -> dict | None:
        """The runs that count for one day, from all its runs in the order of writing."""
        builds = [i for i, r in enumerate(runs) if r["kind"] in (BUILD, BASE) and r[BENIGN] and r[ATTACK]]
        cut = max((i for i in builds if runs[i]["kind"] == BUILD), default=-1)
        live = {r["run_id"]: r for r in runs[cut + 1 :] if r["kind"] == ADDITION}
        build = runs[builds[-1]] if builds else None
        if build:
            live[build["run_id"]] = build
        rows = {f"{c}_rows": sum(r[c]["rows"] or 0 for r in live.values() if r[c]) for c in CLASSES}
        for merge in (r for r in reversed(runs) if r["kind"] == MERGE):
            if set(merge["merged"]) <= set(live):
                live = {k: r for k, r in live.items() if k not in merge["merged"]} | {merge["run_id"]: merge}
        if not live:
            return None
        first = build or runs[-1]
        return {
            "capture_day": first["capture_day"], "draw_salt": first["draw_salt"], "written_at": first["written_at"], **rows,
            "complete": build is not None, "runs": live,
        }

    # -- writing -------------------------------------------------------------
    def write_days(self, enriched: DataFrame, days: list[str], salt: int, keep_added: bool = False) -> dict[tuple[str, str], int]:
        """Build ``days`` from ``enriched`` (capture_day, traffic_class, data columns) as one new run.

        What the days held before is replaced; with ``keep_added``, earlier additions stay.
        Returns rows written per (day, class); a class may have none.
        """
        if not days:
            return {}
        found = self._write(new_run_id(), enriched.where(F.col("capture_day").isin(*days)))
        counts = {(d, c): found.counts.get((d, c), 0) for d in days for c in CLASSES}
        self._complete(found, counts, salt, BASE if keep_added else BUILD)
        return counts

    def add(self, enriched: DataFrame, run_id: str, salt: int) -> dict[tuple[str, str], int]:
        """Add rows to whatever days they belong to, as one new run."""
        found = self._write(run_id, enriched)
        self._complete(found, found.counts, salt, ADDITION)
        return found.counts

    def _write(self, run_id: str, rows: DataFrame) -> Written:
        path = self.run_path(run_id)
        self.own_runs.add(run_id)
        rows.write.mode("errorifexists").option("compression", "snappy").partitionBy(*PARTITIONS).parquet(path)
        fields = rows.drop(*PARTITIONS).schema
        counted = self._scan(fields, [path]).groupBy(*PARTITIONS).count().collect()
        return Written(run_id, fields.json(), {(r["capture_day"], r["traffic_class"]): r["count"] for r in counted})

    def _complete(
        self, run: Written, counts: dict[tuple[str, str], int], salt: int | None, kind: str, merged: dict[str, list[str]] | None = None
    ) -> None:
        """Append the markers of a run, at the present time in UTC."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (d, c, run.run_id, None if salt is None else int(salt), n, True, now, kind, merged and merged[d], run.fields)
            for (d, c), n in counts.items()
        ]
        if rows:
            self.record_markers(self.spark.createDataFrame(rows, MARKER_SCHEMA))

    # -- merging -------------------------------------------------------------
    def merge_files(self) -> dict[tuple[str, str], int]:
        """Rewrite every day that several files could be fewer of: one file per day and class, more only beyond ``FILE_BYTES``.

        Readers go on meanwhile: they keep the files they began with, and later ones find the merged
        rows. Additions written during the merge stay beside it. If a day is built anew during the merge, the merge doesn't
        count. A second merge right after does nothing. Returns rows written per (day, class).
        """
        stored = self.stored_days()
        flows = self.read(stored=stored, files=True)
        if flows is None:
            return {}
        files = flows.select(*PARTITIONS, "_file", "_bytes").distinct().groupBy(*PARTITIONS).agg(
            F.count("*").alias("files"), F.sum("_bytes").alias("bytes")
        )
        parts = {(r["capture_day"], r["traffic_class"]): (r["files"], -(-r["bytes"] // FILE_BYTES)) for r in files.collect()}
        days = sorted({d for (d, _), (n, wanted) in parts.items() if n > wanted})
        if not days:
            return {}
        wanted = F.create_map(*[F.lit(x) for (d, c), (_, n) in parts.items() for x in (f"{c}/{d}", int(n))])
        part = F.pmod(F.xxhash64("_file", "_position"), wanted[F.concat_ws("/", "traffic_class", "capture_day")])
        dealt = flows.where(F.col("capture_day").isin(*days)).repartition(len(parts), *PARTITIONS, part)
        return self.rewrite(dealt.drop("_file", "_bytes", "_position"), days, stored)

    def rewrite(self, rows: DataFrame, days: list[str], stored: dict[str, dict]) -> dict[tuple[str, str], int]:
        """Let ``rows`` stand in for what ``days`` held in ``stored`` (from ``stored_days``), row for row.

        Flows added to the days since then stay beside them. A day built anew since then keeps its new build.
        Until all rows are written, readers find the old ones. Returns rows written per (day, class).
        """
        found = self._write(new_run_id(), rows)
        sources = {d: sorted({leaf for k, r in stored[d]["runs"].items() for leaf in (r["merged"] or [k])}) for d in days}
        self._complete(found, found.counts, None, MERGE, sources)
        return found.counts

    def remove_replaced(self, retention: dt.timedelta) -> list[str]:
        """Delete folders of days that no reader needs since ``retention`` ago; returns them.

        Only what this object has written is deleted. Files of other sessions stay, for whoever owns them.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stored, removed = self.stored_days(), []
        log = self.markers().where("completed").groupBy("capture_day", "run_id").agg(F.max("written_at").alias("written_at")).collect()
        for row in log:
            live = stored[row["capture_day"]]["runs"]
            replaced_at = max(r["written_at"] for r in live.values())
            if row["run_id"] in self.own_runs and row["run_id"] not in live and replaced_at <= now - retention:
                path = self.day_path(row["run_id"], row["capture_day"])
                if remove_folder(self.spark, path):
                    removed.append(path)
        return removed

    # -- reading -------------------------------------------------------------
    def read(
        self, days: list[str] | None = None, positions: bool = False, stored: dict[str, dict] | None = None, files: bool = False
    ) -> DataFrame | None:
        """Rows of the days in the store (all, or those listed): capture_day, traffic_class, data columns.

        Days that the store lacks are left out. Runs with equal columns are read by a single
        scan, others are aligned by name (see ``union_by_name``). ``stored`` may pass what the store holds
        when the caller has just read it. ``positions`` adds the place of each row: it names a file by day, class and
        number, which are the same in every build from the same input, so samples keyed on them are too.
        ``files`` adds path and size of each row's file and the position in it.
        """
        stored = self.stored_days() if stored is None else stored
        wanted = sorted(stored) if days is None else [d for d in dict.fromkeys(days) if d in stored]
        by_fields: dict[str, list[tuple[str, str]]] = {}
        for day in wanted:
            for run_id, run in stored[day]["runs"].items():
                by_fields.setdefault(run["fields"] or self._fields(run_id), []).append((run_id, day))
        frames = []
        for fields, parts in sorted(by_fields.items()):
            runs = sorted({r for r, _ in parts})
            scan = self._scan(T.StructType.fromJson(json.loads(fields)), list(map(self.run_path, runs)))
            data, extra = [c for c in scan.columns if c not in ("run", *PARTITIONS)], []
            if positions:
                extra = [ROW_FILE, ROW_POS, ROW_ID]
                scan = with_row_position(scan)
                stable = F.regexp_replace(ROW_FILE, UNSTABLE_NAME, "")
                scan = scan.withColumn(ROW_FILE, F.when(F.col("run").startswith(STREAM_RUN), F.col(ROW_FILE)).otherwise(stable))
            if files:
                extra += ["_file", "_bytes", "_position"]
                at = F.col("_metadata")
                scan = scan.withColumns({"_file": at["file_path"], "_bytes": at["file_size"], "_position": at["row_index"]})
            counts = F.concat_ws("/", "run", "capture_day").isin(*[f"{r}/{d}" for r, d in parts])
            frames.append(scan.where(counts).select(*PARTITIONS, *[F.col(f"`{c}`") for c in data], *extra))
        if not frames:
            return None
        from flowsmith.sources.days import union_by_name

        return frames[0] if len(frames) == 1 else union_by_name(frames)

    def _fields(self, run_id: str) -> str:
        """Data columns of a run whose markers don't tell them."""
        return self.spark.read.parquet(self.run_path(run_id)).drop(*PARTITIONS).schema.json()

    def _scan(self, fields: T.StructType, paths: list[str]) -> DataFrame:
        """Rows in run folders; partition values are text, whatever they look like."""
        names = [T.StructField(p, T.StringType()) for p in ("run", *PARTITIONS)]
        return self.spark.read.schema(T.StructType([*fields.fields, *names])).option("basePath", f"{self.root}/runs").parquet(*paths)

    # -- export ----------------------------------------------------------------
    def export_csv(self, out_dir: str, days: list[str] | None = None) -> list[dict]:
        """Write stored days as headered CSV, a folder per day and class.

        White space in values is kept as is. An empty class gets a file with
        just the header. One job writes all rows and one all such headers.
        Returns one record per written day and class.
        """
        stored = self.stored_days()
        wanted = sorted(stored) if days is None else [d for d in dict.fromkeys(days) if d in stored]
        if not wanted:
            return []
        flows = self.read(wanted, stored=stored)
        flows.write.mode("errorifexists").partitionBy(*PARTITIONS).option("header", True).option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(out_dir)
        report = [
            {
                "capture_day": day,
                "traffic_class": cls,
                "rows": int(stored[day][f"{cls}_rows"] or 0),
                "path": f"{out_dir.rstrip('/')}/capture_day={folder_name(day)}/traffic_class={cls}",
            }
            for day in wanted
            for cls in CLASSES
        ]
        header = ",".join(c for c in flows.columns if c not in PARTITIONS)
        empty = [(r["capture_day"], r["traffic_class"], header) for r in report if not r["rows"]]
        if empty:
            self.spark.createDataFrame(empty, "capture_day string, traffic_class string, value string").write.mode(
                "append"
            ).partitionBy(*PARTITIONS).text(out_dir)
        return report

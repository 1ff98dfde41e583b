"""Jobs that turn flows into ML features, and checks on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsmith.functions import values as V
from flowsmith.functions.labels import drop_header_residue
from flowsmith.operators import features as feat
from flowsmith.operators.sampling import capped_sample
from flowsmith.plans.enrichment import enriched_typed_days
from flowsmith.plans.ingest import DEFAULT_SALT
from flowsmith.session import col, lookup_side, work_dir
from flowsmith.sources.days import TYPED
from flowsmith.sources.tables import ROW_FILE, ROW_ID, ROW_POS, read_flow_records, read_table

# Row cap of the command-line run.
SAMPLE_CAP = 500_000
# The day that ``apply_fitted_preprocessor`` holds out as "new" data.
HELD_OUT_DAY = "Friday-14-11-2025"

POSITION_COLUMNS = (ROW_FILE, ROW_POS, ROW_ID)


def _flows(spark: SparkSession, tables_dir: str, positions: bool = False) -> DataFrame:
    return drop_header_residue(read_flow_records(spark, tables_dir, positions=positions))


def _features_input(spark: SparkSession, tables_dir: str, positions: bool = False) -> DataFrame:
    """Enriched flows of every typed day without traffic_class (the preprocessing input)."""
    return enriched_typed_days(spark, tables_dir, positions=positions).flows.drop("traffic_class")


# -- single steps over landed flows ------------------------------------------------------
def capped_sample_job(spark: SparkSession, tables_dir: str, n: int = SAMPLE_CAP) -> DataFrame:
    """Exactly min(n, rows) landed flows, uniform without replacement (salt 42)."""
    sample = capped_sample(_flows(spark, tables_dir, positions=True), n, DEFAULT_SALT, keys=(ROW_FILE, ROW_POS))
    return sample.drop(*POSITION_COLUMNS)


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.drop_constant_columns(_flows(spark, tables_dir))


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.fill_missing(_flows(spark, tables_dir))


def replace_infinite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.replace_infinite(_flows(spark, tables_dir))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.label_encode(_flows(spark, tables_dir))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.standard_scale(_flows(spark, tables_dir))


# -- preprocessing of enriched flows -------------------------------------------------------
def preprocess_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every enriched flow: constants dropped, cleaned, labels encoded, z-scored."""
    return feat.preprocess(_features_input(spark, tables_dir))


def preprocess_sample(flows: DataFrame, cap: int | None, salt: int = DEFAULT_SALT) -> DataFrame:
    """Features from an exact uniform sample of at most ``cap`` flows scanned with row positions."""
    sample = capped_sample(flows, cap, salt, keys=(ROW_FILE, ROW_POS)).drop(*POSITION_COLUMNS)
    return feat.preprocess(sample)


def preprocess_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features from a uniform sample of at most 500,000 enriched flows, as the command line makes them."""
    return preprocess_sample(_features_input(spark, tables_dir, positions=True), SAMPLE_CAP)


def fit_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted state per input column: position, action, mean and deviation."""
    return feat.fit_preprocessor(_features_input(spark, tables_dir)).plan_frame(spark)


def apply_fitted_preprocessor(spark: SparkSession, tables_dir: str, held_out: str = HELD_OUT_DAY) -> DataFrame:
    """Fit on every typed day but ``held_out`` and transform the held-out day with that state."""
    flows = _features_input(spark, tables_dir)
    model = feat.fit_preprocessor(flows.where(F.col("capture_day") != held_out))
    return model.transform(flows.where(F.col("capture_day") == held_out))


def feature_drift_report(spark: SparkSession, tables_dir: str, new_day: str = HELD_OUT_DAY) -> DataFrame:
    """How every scaled column of ``new_day`` differs from the other typed days."""
    typed = read_table(spark, tables_dir, "capture_days").where(F.col("source_form") == TYPED)
    flows = _flows(spark, tables_dir).join(typed.select("capture_day"), "capture_day", "left_semi").drop("label")
    return feat.drift_report(flows.where(F.col("capture_day") != new_day), flows.where(F.col("capture_day") == new_day))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row's code with the label string it stands for."""
    flows = _features_input(spark, tables_dir)
    model = feat.fit_preprocessor(flows)
    features = model.transform(flows)
    vocab = lookup_side(model.vocabulary.select(F.col("code"), F.col("label").alias("_decoded")), model.vocabulary_rows)
    return features.select(F.col("label").alias("code")).join(vocab, "code", "left").select(
        "code", F.col("_decoded").alias("label")
    )


def scale_report(features: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per double column: rows, bad values, mean, population deviation and whether it is scaled."""
    doubles = [f for f in features.schema.fields if V.is_floating(f.dataType)]
    if not doubles:
        return features.sparkSession.createDataFrame(
            [], "column_name string, rows long, bad_values long, mean double, sd double, scaled boolean"
        )
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(doubles):
        x = col(f.name)
        bad = V.is_missing(x, f.dataType) | V.is_infinite(x, f.dataType)
        aggs += [
            F.count_if(bad).alias(f"b{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_pop(x).alias(f"s{i}"),
            F.count_if(F.coalesce(x != 0.0, F.lit(True))).alias(f"nz{i}"),
        ]
    stats = features.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"b{i}").alias("bad_values"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("sd"),
            F.coalesce(
                (F.abs(F.col(f"m{i}")) <= tolerance)
                & ((F.abs(F.col(f"s{i}") - 1.0) <= tolerance) | (F.col(f"nz{i}") == 0)),
                F.lit(False),
            ).alias("scaled"),
        )
        for i, f in enumerate(doubles)
    ]
    return stats.select(F.inline(F.array(*rows)))


def feature_scale_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale_report(preprocess_flows(spark, tables_dir))


def write_feature_snapshot(features: DataFrame, out_dir: str, day: str = "capture_day") -> DataFrame:
    """Store features, one dataset per day when the day column survived preprocessing.

    Returns rows written per day (capture_day null for an unsplit snapshot).
    """
    spark = features.sparkSession
    if day in features.columns:
        features.write.mode("errorifexists").partitionBy(day).parquet(out_dir)
        # The day is read back as text, whatever a day name looks like.
        written = spark.read.schema(features.schema).parquet(out_dir)
        return written.groupBy(day).agg(F.count("*").alias("rows")).select(F.col(day).alias("capture_day"), "rows")
    features.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).agg(F.count("*").alias("rows")).select(
        F.lit(None).cast("string").alias("capture_day"), "rows"
    )


def feature_snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the preprocessed features split by capture day; report rows stored per day."""
    return write_feature_snapshot(preprocess_flows(spark, tables_dir), work_dir(spark, "features"))


# -- DuckDB statements of the single steps over landed flows --------------------------------------
def _statements():
    from flowsmith.plans.profiles import FLOW_COLUMNS

    landed = "(SELECT * FROM flow_records WHERE NOT coalesce(label = 'Label' AND flow_ts = 'Timestamp', false))"

    def fill(name: str, kind: str) -> str:
        if kind == "double":
            return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0.0 ELSE {name} END AS {name}"
        if kind == "bigint":
            return f"coalesce({name}, 0) AS {name}"
        if kind == "string":
            return f"coalesce({name}, '0') AS {name}"
        return name

    def no_inf(name: str, kind: str) -> str:
        return f"CASE WHEN isinf({name}) THEN 0.0 ELSE {name} END AS {name}" if kind == "double" else name

    def scaled(name: str, kind: str) -> str:
        if kind not in ("double", "bigint") or name == "label":
            return name
        c = f"(CASE WHEN {name} IS NULL OR isnan({name}::DOUBLE) OR isinf({name}::DOUBLE) THEN 0.0 ELSE {name}::DOUBLE END)"
        return (
            f"CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0.0 "
            f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {name}"
        )

    return {
        "fill_missing": "SELECT " + ", ".join(fill(n, k) for n, k in FLOW_COLUMNS) + f" FROM {landed}",
        "replace_infinite": "SELECT " + ", ".join(no_inf(n, k) for n, k in FLOW_COLUMNS) + f" FROM {landed}",
        "standard_scale": "SELECT " + ", ".join(scaled(n, k) for n, k in FLOW_COLUMNS) + f" FROM {landed}",
        "label_encode": (
            f"WITH f AS {landed}, v AS (SELECT l, (row_number() OVER (ORDER BY l) - 1)::BIGINT AS code "
            "FROM (SELECT DISTINCT coalesce(label, '0') AS l FROM f)) SELECT "
            + ", ".join("v.code AS label" if n == "label" else f"f.{n}" for n, _ in FLOW_COLUMNS)
            + " FROM f JOIN v ON coalesce(f.label, '0') = v.l"
        ),
        "feature_snapshot_sink": (
            "SELECT capture_day, count(*) AS rows FROM flow_records f "
            "JOIN (SELECT capture_day FROM capture_days WHERE source_form = 'typed') USING (capture_day) "
            "WHERE NOT coalesce(label = 'Label' AND flow_ts = 'Timestamp', false) GROUP BY capture_day"
        ),
    }


_SQL = _statements()
FILL_MISSING_SQL = _SQL["fill_missing"]
REPLACE_INFINITE_SQL = _SQL["replace_infinite"]
STANDARD_SCALE_SQL = _SQL["standard_scale"]
LABEL_ENCODE_SQL = _SQL["label_encode"]
FEATURE_SNAPSHOT_SINK_SQL = _SQL["feature_snapshot_sink"]

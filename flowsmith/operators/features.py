"""Feature preparation: constant columns, missing and infinite values, labels, scaling.

``fit_preprocessor`` computes everything that depends on the data in one
aggregate over all columns (constant test, then mean and population
deviation of the cleaned numeric values) plus the label vocabulary;
``PreprocessorModel.transform`` applies it in a single projection and one
lookup join. The fitted state is returned, so codes can be decoded and new
data can be transformed with the same codes and scales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsmith.functions import values as V
from flowsmith.operators.numbering import number_within
from flowsmith.session import col, lookup_side, materialize

# The string a missing label becomes before encoding; it sorts before letters.
MISSING_LABEL = "0"


def _fields(df: DataFrame) -> list[T.StructField]:
    return list(df.schema.fields)


# -- constant columns ------------------------------------------------------------------
def _constant_aggs(fields: list[T.StructField]) -> list:
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        v = V.fold_missing(col(f.name), f.dataType)
        aggs += [F.count(v).alias(f"c{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    return aggs


def _constants_from(r, fields: list[T.StructField]) -> list[str]:
    n = r["__n"]
    out = []
    for i, f in enumerate(fields):
        c = r[f"c{i}"]
        if c == 0 or (c == n and r[f"lo{i}"] == r[f"hi{i}"]):
            out.append(f.name)
    return out


def constant_columns(df: DataFrame) -> list[str]:
    """Columns with at most one distinct value, null and NaN together counting as one.

    Uses count, min and max per column in one aggregate (no distinct counts):
    after folding NaN to null a column is constant if it is all missing, or
    if it has no missing value and its min equals its max.
    """
    fields = _fields(df)
    return _constants_from(df.agg(*_constant_aggs(fields)).first(), fields)


def drop_constant_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop every constant column except those listed in ``keep``."""
    drop = [c for c in constant_columns(df) if c not in keep]
    return df.select(*[col(c) for c in df.columns if c not in drop])


# -- cleaning ------------------------------------------------------------------------------
def fill_missing(df: DataFrame) -> DataFrame:
    """Null and NaN to 0 (0.0, '0', false by type) in every column; other values unchanged."""
    return df.select(*[V.fill_missing(col(f.name), f.dataType).alias(f.name) for f in _fields(df)])


def replace_infinite(df: DataFrame) -> DataFrame:
    """+Infinity and -Infinity to 0.0 in floating columns; NaN and null stay."""
    return df.select(*[V.zero_infinite(col(f.name), f.dataType).alias(f.name) for f in _fields(df)])


# -- labels -----------------------------------------------------------------------------
def label_text(label: str = "label") -> F.Column:
    return F.coalesce(col(label).cast("string"), F.lit(MISSING_LABEL))


def label_vocabulary(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, code, rows): each distinct label string, its 0-based code-point rank and row count."""
    counts = df.groupBy(label_text(label).alias("label")).agg(F.count("*").alias("rows"))
    return number_within(counts.withColumn("_g", F.lit(0)), "_g", "label", "code").select("label", "code", "rows")


def encode_labels(df: DataFrame, vocabulary: DataFrame, label: str = "label", vocabulary_rows: int | None = None) -> DataFrame:
    """Replace ``label`` by its code in ``vocabulary``; a label not in it becomes null."""
    n = vocabulary_rows if vocabulary_rows is not None else vocabulary.count()
    codes = lookup_side(vocabulary.select(F.col("label").alias("_lt"), F.col("code").alias("_code")), n)
    joined = df.withColumn("_lt", label_text(label)).join(codes, "_lt", "left")
    return joined.select(*[F.col("_code").alias(label) if c == label else col(c) for c in df.columns])


def label_encode(df: DataFrame, label: str = "label") -> DataFrame:
    """Labels to their 0-based rank among the input's sorted distinct label strings."""
    vocab = materialize(label_vocabulary(df, label), "label-vocabulary")
    return encode_labels(df, vocab, label)


# -- scaling --------------------------------------------------------------------------------
def standard_scale(df: DataFrame, exclude: tuple[str, ...] = ("label",)) -> DataFrame:
    """Clean numeric columns (missing and infinite to 0) and z-score them with the population deviation.

    Columns in ``exclude`` and non-numeric columns pass unchanged. A column
    whose cleaned values are all equal becomes 0.0.
    """
    numeric = [f for f in _fields(df) if V.is_numeric(f.dataType) and f.name not in exclude]
    stats = _moments(df, numeric)
    out = []
    for f in _fields(df):
        if f in numeric:
            out.append(_scaled(V.cleaned_number(col(f.name), f.dataType), *stats[f.name]).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def _moment_aggs(numeric: list[T.StructField]) -> list:
    aggs = []
    for i, f in enumerate(numeric):
        x = V.cleaned_number(col(f.name), f.dataType)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"mlo{i}"), F.max(x).alias(f"mhi{i}")]
    return aggs


def _moments(df: DataFrame, numeric: list[T.StructField]) -> dict[str, tuple[float, float]]:
    if not numeric:
        return {}
    r = df.agg(*_moment_aggs(numeric)).first()
    return {f.name: _stat(r, i) for i, f in enumerate(numeric)}


def _stat(r, i: int) -> tuple[float, float]:
    mean, sd = r[f"m{i}"], r[f"s{i}"]
    if mean is None or r[f"mlo{i}"] == r[f"mhi{i}"]:
        return (mean if mean is not None else 0.0, 0.0)
    return (mean, sd or 0.0)


def _scaled(x: F.Column, mean: float, sd: float) -> F.Column:
    if not sd:
        return F.lit(0.0)
    return (x - F.lit(mean)) / F.lit(sd)


# -- fitted preprocessing ---------------------------------------------------------------
@dataclass
class ColumnPlan:
    name: str
    position: int
    action: str  # dropped, encoded, scaled, kept
    dtype: T.DataType
    mean: float | None = None
    std: float | None = None


@dataclass
class PreprocessorModel:
    """What ``fit_preprocessor`` learned; applies the same steps to any rows with these columns."""

    columns: list[ColumnPlan]
    vocabulary: DataFrame | None
    vocabulary_rows: int
    label: str

    def plan_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c.name, c.position, c.action, c.mean, c.std) for c in self.columns]
        return spark.createDataFrame(rows, "column_name string, position long, action string, mean double, std double")

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the fitted constant columns, clean, encode and scale, column order kept."""
        kept = [c for c in self.columns if c.action != "dropped" and c.name in df.columns]
        if self.vocabulary is not None and any(c.action == "encoded" for c in kept):
            df = encode_labels(df, self.vocabulary, self.label, self.vocabulary_rows)
        out = []
        types = {f.name: f.dataType for f in _fields(df)}
        for c in kept:
            x = col(c.name)
            if c.action == "encoded":
                out.append(x.cast("long").alias(c.name))
            elif c.action == "scaled":
                out.append(_scaled(V.cleaned_number(x, types[c.name]), c.mean, c.std).alias(c.name))
            else:
                out.append(V.zero_infinite(V.fill_missing(x, types[c.name]), types[c.name]).alias(c.name))
        return df.select(*out)


def fit_preprocessor(df: DataFrame, label: str = "label", keep: tuple[str, ...] = ()) -> PreprocessorModel:
    """Learn dropped columns, label codes and per-column mean and population deviation.

    Constant columns (``constant_columns``) are dropped unless listed in
    ``keep``. Moments are those of the cleaned values: null, NaN and
    +/-Infinity counted as 0.
    """
    fields = _fields(df)
    # One pass: the constant test of every column and the moments of every
    # numeric column; moments of columns that turn out constant are unused.
    numeric_all = [f for f in fields if f.name != label and V.is_numeric(f.dataType)]
    r = df.agg(*_constant_aggs(fields), *_moment_aggs(numeric_all)).first()
    dropped = set(c for c in _constants_from(r, fields) if c not in keep)
    stats = {f.name: _stat(r, i) for i, f in enumerate(numeric_all) if f.name not in dropped}
    plans = []
    for i, f in enumerate(fields):
        if f.name in dropped:
            plans.append(ColumnPlan(f.name, i, "dropped", f.dataType))
        elif f.name == label:
            plans.append(ColumnPlan(f.name, i, "encoded", f.dataType))
        elif f.name in stats:
            mean, sd = stats[f.name]
            plans.append(ColumnPlan(f.name, i, "scaled", f.dataType, float(mean), float(sd)))
        else:
            plans.append(ColumnPlan(f.name, i, "kept", f.dataType))
    vocabulary, n_vocab = None, 0
    if label in df.columns and label not in dropped:
        vocabulary = materialize(label_vocabulary(df, label), "label-vocabulary")
        n_vocab = vocabulary.count()
    return PreprocessorModel(plans, vocabulary, n_vocab, label)


def preprocess(df: DataFrame, label: str = "label", keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop constant columns, zero missing and infinite values, encode labels, z-score numerics.

    Empty input is returned unchanged.
    """
    if df.isEmpty():
        return df
    return fit_preprocessor(df, label, keep).transform(df)


def drift_report(fitted: DataFrame, new: DataFrame) -> DataFrame:
    """Mean and population deviation of every scaled column over ``fitted`` and ``new`` rows, and how they moved.

    Columns and fitted values are those of ``fit_preprocessor``. Values of
    ``new`` are null without rows, the shift and ratio also where the fitted deviation is 0.
    """
    types = {f.name: f for f in _fields(fitted)}
    scaled = [c for c in fit_preprocessor(fitted).columns if c.action == "scaled"]
    r = new.agg(F.count("*").alias("__n"), *_moment_aggs([types[c.name] for c in scaled])).first()
    rows = []
    for i, c in enumerate(scaled):
        mean, std = _stat(r, i) if r["__n"] else (None, None)
        moved = mean is not None and c.std
        rows.append((c.name, c.mean, c.std, mean, std, (mean - c.mean) / c.std if moved else None, std / c.std if moved else None))
    return fitted.sparkSession.createDataFrame(
        rows,
        "column_name string, fitted_mean double, fitted_std double, new_mean double, new_std double, "
        "mean_shift double, std_ratio double",
    )

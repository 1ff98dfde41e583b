"""Column profiles: distinct counts, dirty-value counts, quantiles, repeated rows.

Each profile is one aggregate over all columns (plus a small second pass
where exactness demands it) and returns a long table, one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions import values as V
from flowsmith.session import col

# Columns whose approximate distinct count falls below this are recounted exactly.
EXACT_RECOUNT_BELOW = 100


def _long_form(one_row: DataFrame, structs: list) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def column_cardinality(df: DataFrame) -> DataFrame:
    """(column_name, n_distinct): distinct non-missing values plus one if any null or NaN.

    Cells are unpivoted to (column, value) so one distinct aggregate grouped by
    column name serves every column, instead of one ``Expand`` copy of each row
    per column. Equal values collapse in the map-side partial aggregate.
    """
    counts = {
        r["column_name"]: r["n"]
        for r in stacked_values(df)
        .groupBy("column_name")
        .agg((F.count_distinct("value") + F.coalesce(F.max(F.col("missing").cast("int")), F.lit(0))).alias("n"))
        .collect()
    }
    rows = [(f.name, int(counts.get(f.name, 0))) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, n_distinct long")


def stacked_values(df: DataFrame) -> DataFrame:
    """(column_name, value, missing): every cell as text, NaN folded to null and -0.0 to 0.0."""
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            V.fold_missing(col(f.name), f.dataType).cast("string").alias("value"),
            V.is_missing(col(f.name), f.dataType).alias("missing"),
        )
        for f in df.schema.fields
    ]
    return df.select(F.inline(F.array(*cells)))


def approx_column_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) from HyperLogLog++ sketches, about ``rsd`` relative error.

    Cells are unpivoted to (column, value) and one sketch is kept per column
    name: a single small aggregate whatever the width of the table, combined
    map-side before the shuffle. Columns estimated below
    ``EXACT_RECOUNT_BELOW`` are recounted exactly (they are low-cardinality,
    so the exact distinct is cheap).
    """
    cells = stacked_values(df)
    estimates = {
        r["column_name"]: (r["approx"], r["missing"])
        for r in cells.groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).alias("approx"), F.max(F.col("missing").cast("int")).alias("missing"))
        .collect()
    }
    small = [c for c, (a, m) in estimates.items() if a + (m or 0) < EXACT_RECOUNT_BELOW]
    if small:
        exact = (
            cells.where(F.col("column_name").isin(*small))
            .groupBy("column_name")
            .agg(F.count_distinct("value").alias("exact"))
            .collect()
        )
        for r in exact:
            estimates[r["column_name"]] = (r["exact"], estimates[r["column_name"]][1])
    rows = [(f.name, int(estimates[f.name][0] + (estimates[f.name][1] or 0))) if f.name in estimates else (f.name, 0) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct long")


def dirty_value_census(df: DataFrame, by: str = "capture_day") -> DataFrame:
    """Per ``by`` value and numeric column: rows, nulls, NaN, +Infinity and -Infinity counts."""
    numeric = [f for f in df.schema.fields if V.is_numeric(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(numeric):
        x = col(f.name)
        floating = V.is_floating(f.dataType)
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(x)) if floating else F.lit(0).cast("long")).alias(f"nan{i}"),
            (F.count_if(x == float("inf")) if floating else F.lit(0).cast("long")).alias(f"p{i}"),
            (F.count_if(x == float("-inf")) if floating else F.lit(0).cast("long")).alias(f"q{i}"),
        ]
    stats = df.groupBy(by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"nan{i}").alias("nans"),
            F.col(f"p{i}").alias("pos_inf"),
            F.col(f"q{i}").alias("neg_inf"),
        )
        for i, f in enumerate(numeric)
    ]
    return stats.select(by, "rows", F.inline(F.array(*structs))).select(
        by, "column_name", "rows", "nulls", "nans", "pos_inf", "neg_inf"
    )


def approx_quantiles(
    df: DataFrame, columns: list[str], probabilities=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per column: n finite values and approximate quantiles over them (rank error ~ 1/accuracy)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        x = col(c)
        finite = ~(V.is_missing(x, types[c]) | V.is_infinite(x, types[c]))
        v = F.when(finite, x.cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probabilities), accuracy).alias(f"q{i}")]
    stats = df.agg(*aggs)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n"),
            *[F.col(f"q{i}")[j].cast("double").alias(name) for j, name in enumerate(names)],
        )
        for i, c in enumerate(columns)
    ]
    return _long_form(stats, structs)


def repeated_rows(df: DataFrame, by: str = "capture_day") -> DataFrame:
    """Per ``by``: rows, distinct rows, repeated rows and the largest number of equal rows.

    Rows are equal when every column is (null equal to null, NaN to NaN).
    Copies collapse in the map-side partial aggregate, so a row repeated a
    million times costs no more shuffle than one.
    """
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count("*").alias("_copies"))
    return groups.groupBy(by).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.sum("_copies") - F.count("*")).cast("long").alias("repeated_rows"),
        F.max("_copies").cast("long").alias("max_copies"),
    )

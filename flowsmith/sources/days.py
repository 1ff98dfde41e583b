"""The day catalog, day sources and the union of days with different columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsmith.functions.labels import drop_header_residue
from flowsmith.session import materialize
from flowsmith.sources.csv_text import ParsedText, count_data_lines, parse_text_days

TYPED, TEXT, NONE = "typed", "text", "none"


def _rank(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return 1
    return 2


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union matching columns by name, absent columns null.

    Column order: the first frame's columns, then new columns in order of
    appearance. A column that is integral in one frame and floating in
    another becomes double; any other type conflict becomes string.
    """
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            elif types[field.name] != field.dataType:
                a, b = types[field.name], field.dataType
                if _rank(a) < 2 and _rank(b) < 2:
                    types[field.name] = T.DoubleType() if max(_rank(a), _rank(b)) == 1 else T.LongType()
                else:
                    types[field.name] = T.StringType()
    aligned = [
        f.select(
            *[
                (F.col(f"`{c}`") if c in f.columns else F.lit(None)).cast(types[c]).alias(c)
                for c in order
            ]
        )
        for f in frames
    ]
    return reduce(DataFrame.unionByName, aligned)


@dataclass
class FlowSources:
    """Where each catalogued day's flows come from.

    ``catalog`` has capture_day, file_name, source_form ('typed', 'text' or
    'none'); ``typed`` holds landed flow rows (scanned with row positions for
    keyed draws), ``text`` holds chunked CSV lines.
    """

    catalog: DataFrame
    typed: DataFrame | None = None
    text: DataFrame | None = None
    _forms: dict | None = None
    _parsed: dict | None = None

    def forms(self) -> dict[str, str]:
        """capture_day -> source_form (catalog-sized, read once)."""
        if self._forms is None:
            self._forms = {
                r["capture_day"]: r["source_form"] for r in self.catalog.select("capture_day", "source_form").collect()
            }
        return self._forms

    def typed_flows(self, days: list[str]) -> DataFrame:
        """Landed rows of ``days``, header residue removed, repeats kept."""
        return drop_header_residue(self.typed.where(F.col("capture_day").isin(*days)))

    def parsed_text(self, days: list[str]) -> ParsedText:
        """Flows of text ``days``, parsed once and kept as a table in the shared folder."""
        key = tuple(sorted(set(days)))
        if self._parsed is None:
            self._parsed = {}
        if key not in self._parsed:
            parsed = parse_text_days(self.text.where(F.col("capture_day").isin(*key)))
            # Filtered once written: before, each line would be split a second time for the filter.
            parsed.rows = drop_header_residue(materialize(parsed.rows, "parsed-text"))
            self._parsed[key] = parsed
        return self._parsed[key]

    def flow_counts(self, days: list[str]) -> DataFrame:
        """(capture_day, flows) per available day: typed rows without residue, text data lines."""
        forms = self.forms()
        typed_days = [d for d in days if forms.get(d) == TYPED]
        text_days = [d for d in days if forms.get(d) == TEXT]
        parts = []
        if typed_days and self.typed is not None:
            parts.append(self.typed_flows(typed_days).groupBy("capture_day").agg(F.count("*").alias("flows")))
        if text_days and self.text is not None:
            parsed = (self._parsed or {}).get(tuple(sorted(set(text_days))))
            if parsed:
                parts.append(parsed.rows.groupBy("capture_day").agg(F.count("*").alias("flows")))
            else:
                parts.append(count_data_lines(self.text.where(F.col("capture_day").isin(*text_days))))
        if not parts:
            return self.catalog.sparkSession.createDataFrame([], "capture_day string, flows long")
        return reduce(DataFrame.unionByName, parts)


def day_source_scan(requested: DataFrame, sources: FlowSources) -> DataFrame:
    """Resolve requested days (column capture_day) against the catalog.

    One row per distinct requested day: capture_day, source_form (null if not
    catalogued), status ('read' for typed or text days, else 'skipped') and
    flows (rows the day's source holds; null when skipped).
    """
    req = requested.where(F.col("capture_day").isNotNull()).select("capture_day").distinct()
    forms = req.join(sources.catalog.select("capture_day", "source_form"), "capture_day", "left")
    days = [r["capture_day"] for r in forms.where(F.col("source_form").isin(TYPED, TEXT)).collect()]
    counts = sources.flow_counts(days)
    status = F.when(F.col("source_form").isin(TYPED, TEXT), F.lit("read")).otherwise(F.lit("skipped"))
    return forms.join(counts, "capture_day", "left").select(
        "capture_day",
        "source_form",
        status.alias("status"),
        F.when(status == "read", F.coalesce(F.col("flows"), F.lit(0))).cast("long").alias("flows"),
    )

"""The attack rule and the header-residue rule for flow labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.session import col

# A header line repeated inside a capture file lands as a row whose label is
# the header's label name and whose timestamp is the header's timestamp name.
RESIDUE_LABEL = "Label"
RESIDUE_TIMESTAMP = "Timestamp"

BENIGN = "benign"
ATTACK = "attack"


def is_attack(label: str | None = "label") -> Column:
    """True unless the lower-cased label is exactly ``benign``.

    No trimming: `` Benign`` is an attack. A null label is an attack. With no
    label column at all (``label=None``) every flow is benign.
    """
    if label is None:
        return F.lit(False)
    return ~F.lower(col(label)).eqNullSafe(BENIGN)


def traffic_class(attack: Column) -> Column:
    """``'attack'`` or ``'benign'`` from an attack flag."""
    return F.when(attack, F.lit(ATTACK)).otherwise(F.lit(BENIGN))


def is_header_residue(label: str = "label", flow_ts: str = "flow_ts") -> Column:
    """True for a repeated header line that landed as a flow row; never null."""
    return F.coalesce(
        (col(label) == RESIDUE_LABEL) & (col(flow_ts) == RESIDUE_TIMESTAMP),
        F.lit(False),
    )


def drop_header_residue(df: DataFrame, label: str = "label", flow_ts: str = "flow_ts") -> DataFrame:
    """Rows that are real flows: header-residue rows removed, repeats kept."""
    if label not in df.columns or flow_ts not in df.columns:
        return df
    return df.where(~is_header_residue(label, flow_ts))


def canonical_label(label: str = "label") -> Column:
    """Lower-case label without surrounding white space (null stays null)."""
    return F.lower(F.regexp_replace(col(label), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", ""))

"""IPv4 text rules: feed-line skipping, dotted-quad extraction, address forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits, not preceded or
# followed by an ASCII word character (letters, digits, underscore). Octets
# are not range-checked and leading zeros are kept, as feeds deliver them.
IPV4_PATTERN = r"(?<![A-Za-z0-9_])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![A-Za-z0-9_])"

# A feed line is skipped when it is empty or its first character that is not
# white space (space, tab, LF, VT, FF, CR) is '#'.
SKIPPED_LINE_PATTERN = r"^[ \t\n\x0B\f\r]*(?:#|\z)"

# A number from 0 to 255 without leading zeros.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# RFC 1918 private address forms: 10.a.b.c, 172.16-31.b.c and 192.168.b.c.
PRIVATE_PATTERN = (
    rf"^(?:10\.{OCTET}\.{OCTET}\.{OCTET}"
    rf"|172\.(?:1[6-9]|2[0-9]|3[01])\.{OCTET}\.{OCTET}"
    rf"|192\.168\.{OCTET}\.{OCTET})$"
)

# Pool addresses used when every feed and pinned list of a kind is empty.
FALLBACK_ADDRESS = {"malicious": "198.51.100.1", "benign": "8.8.8.8"}


def is_skipped_line(line: Column) -> Column:
    return line.rlike(SKIPPED_LINE_PATTERN)


def extract_all(text: Column) -> Column:
    """Array of every leftmost non-overlapping dotted quad in ``text``."""
    return F.regexp_extract_all(text, F.lit(IPV4_PATTERN), 0)


def is_private(ip: Column) -> Column:
    return F.coalesce(ip.rlike(PRIVATE_PATTERN), F.lit(False))


def in_private_block(ip: Column) -> Column:
    """True if the text begins like a private address, whatever follows (pools hold octets above 255); never null."""
    return F.coalesce(ip.rlike(r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\."), F.lit(False))


def private_block(ip: Column) -> Column:
    """'10', '172' or '192.168' for a private address, else null."""
    return (
        F.when(ip.rlike(r"^10\."), F.lit("10"))
        .when(ip.rlike(r"^172\."), F.lit("172"))
        .when(ip.rlike(r"^192\.168\."), F.lit("192.168"))
    )


def octet_problem(ip: Column) -> Column:
    """'octet_over_255', else 'leading_zero', else null; parts that are no numbers have neither."""
    octets = F.split(ip, r"\.")
    over = F.exists(octets, lambda o: o.try_cast("long") > 255)
    zero = F.exists(octets, lambda o: (F.length(o) > 1) & o.startswith("0"))
    return F.when(over, F.lit("octet_over_255")).when(zero, F.lit("leading_zero"))

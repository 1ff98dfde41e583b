"""Keyed, reproducible random draws.

Spark's ``rand(seed)`` depends on how rows are partitioned, so a retried or
re-partitioned job would draw differently. Every draw here is instead a
64-bit ``xxhash64`` of (salt, purpose tag, key parts): the same row, salt and
tag always give the same value on any cluster layout, and different tags
give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def keyed_hash(salt, tag: str, *parts: Column) -> Column:
    """Signed 64-bit hash of (salt, tag, parts)."""
    return F.xxhash64(_as_col(salt).cast("long"), F.lit(tag), *parts)


def uniform_index(salt, tag: str, size, *parts: Column) -> Column:
    """A uniform integer in ``[0, size)``; null when ``size`` is not positive."""
    size_c = _as_col(size).cast("long")
    return F.when(size_c > 0, F.pmod(keyed_hash(salt, tag, *parts), size_c))


def uniform_unit(salt, tag: str, *parts: Column) -> Column:
    """A uniform double in ``[0, 1)`` from the top 53 bits of the hash."""
    return F.shiftrightunsigned(keyed_hash(salt, tag, *parts), 11).cast("double") / F.lit(_TWO_POW_53)


def private_address(salt, day: Column, slot: Column) -> tuple[Column, Column]:
    """(block, address) of private slot ``slot`` of a day's mixed pool.

    The block is one of '10', '172', '192.168' with equal probability; free
    octets are uniform on 0..255 and the second octet of block 172 on 16..31.
    One 64-bit hash of (salt, day, slot) supplies everything: disjoint bit
    fields give the three octets and the high 32 bits pick the block. The
    address is a pure function of (salt, day, slot), so a drawn slot never
    needs a lookup.
    """
    h = keyed_hash(salt, "private", day, slot)
    net = F.pmod(F.shiftrightunsigned(h, 32), F.lit(3))
    o2 = F.shiftright(h, 16).bitwiseAND(F.lit(255))
    o3 = F.shiftright(h, 8).bitwiseAND(F.lit(255)).cast("string")
    o4 = h.bitwiseAND(F.lit(255)).cast("string")
    block = F.when(net == 0, F.lit("10")).when(net == 1, F.lit("172")).otherwise(F.lit("192.168"))
    second = F.when(net == 0, o2.cast("string")).when(net == 1, (F.lit(16) + o2.bitwiseAND(F.lit(15))).cast("string"))
    address = F.concat_ws(".", block, second, o3, o4)
    return block, address

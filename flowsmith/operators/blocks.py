"""Address blocks and ranges, and the narrowest one that holds an address.

A range of addresses is cut into aligned blocks, each with its own prefix. An address lies in a block
exactly if it begins with that prefix, so an ordinary join on the prefix finds all blocks that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.ipv4 import OCTET
from flowsmith.session import lookup_side

ADDRESS = rf"{OCTET}(?:\.{OCTET}){{3}}"
CIDR = rf"^({ADDRESS})/(3[0-2]|[12]?[0-9])$"
RANGE = rf"^({ADDRESS})-({ADDRESS})$"
SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
SHORT = 12  # prefixes of at most so many bits are few, and many addresses share them


def to_number(ip: Column) -> Column:
    """An address as a number; null if it is no four numbers from 0 to 255 without leading zeros."""
    parts = F.transform(F.split(ip, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    return F.when(ip.rlike(f"^{ADDRESS}$"), value)


def to_address(number: Column) -> Column:
    return F.concat_ws(".", *[F.shiftright(number, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)])


def blocks_in(lines: DataFrame) -> DataFrame:
    """``(kind, low, high)`` of each line that is wholly a block or a range; text from '#' on doesn't count."""
    text = F.regexp_replace(F.regexp_replace("line", "(?s)#.*", ""), SPACE, "")
    size = F.expr("shiftleft(1L, 32 - try_cast(nullif(bits, '') AS int))")
    found = lines.select("kind", text.alias("text")).where(F.col("text").rlike(f"{CIDR}|{RANGE}")).select(
        "kind",
        F.coalesce(to_number(F.regexp_extract("text", CIDR, 1)), to_number(F.regexp_extract("text", RANGE, 1))).alias("first"),
        to_number(F.regexp_extract("text", RANGE, 2)).alias("last"),
        F.regexp_extract("text", CIDR, 2).alias("bits"),
    )
    low = F.when(F.col("last").isNull(), F.col("first") - F.col("first") % size).otherwise(F.col("first"))
    found = found.select("kind", low.alias("low"), F.coalesce("last", low + size - 1).alias("high"))
    return found.where("low <= high").distinct()


def aligned_parts(low: Column, high: Column) -> Column:
    """The fewest aligned blocks that make up a range: an array of ``bits`` (of the size) and ``prefix``.

    With the highest bit in which both ends differ, the range falls into two sides. The bits set in
    the length of a side are the sizes of its blocks.
    """
    end = high + 1
    top = F.length(F.bin(low.bitwiseXOR(end))) - 1
    middle = F.call_function("shiftleft", F.call_function("shiftright", end, top), top)
    bits = F.sequence(F.lit(0), F.lit(32))

    def side(length: Column, start: Column, step: int) -> Column:
        def block(k: Column) -> Column:
            longer = k if step < 0 else k + 1
            at = start + step * F.call_function("shiftleft", F.call_function("shiftright", length, longer), longer)
            return F.struct(k.alias("bits"), F.call_function("shiftright", at, k).alias("prefix"))

        return F.transform(F.filter(bits, lambda k: F.call_function("shiftright", length, k) % 2 == 1), block)

    return F.concat(side(middle - low, middle, -1), side(end - middle, middle, 1))


def narrowest_blocks(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each address and kind of block, the block with the fewest addresses that holds it; of equal ones the lowest.

    ``addresses`` has ``ip`` and any other columns, ``blocks`` is ``(kind, low, high)``. Adds ``block_kind``,
    ``first_ip``, ``last_ip`` and ``addresses``. Rows whose ``ip`` is no address, or lies in no block, are left out.
    """
    best = F.min(F.struct((F.col("high") - F.col("low") + 1).alias("addresses"), "low", "high")).alias("block")
    parts = blocks.select("kind", "low", "high", F.inline(aligned_parts(F.col("low"), F.col("high"))))
    parts = parts.groupBy("bits", "prefix", F.col("kind").alias("block_kind")).agg(best)
    numbered = addresses.withColumn("_number", to_number(F.col("ip"))).where(F.col("_number").isNotNull())

    def holding(sizes: range, some: DataFrame) -> DataFrame:
        each = numbered.withColumn("bits", F.explode(F.array(*map(F.lit, sizes))))
        return each.withColumn("prefix", F.expr("shiftright(_number, bits)")).join(some, ["bits", "prefix"])

    # Short prefixes make 2 ** 13 blocks of each kind at most, which are sent to all tasks.
    wide, narrow = parts.where(F.col("bits") >= 32 - SHORT), parts.where(F.col("bits") < 32 - SHORT)
    found = holding(range(32 - SHORT, 33), F.broadcast(wide)).union(holding(range(32 - SHORT), lookup_side(narrow, narrow.count())))
    block = F.min("block")
    return found.groupBy(*[F.col(f"`{c}`") for c in addresses.columns], "block_kind").agg(block.alias("block")).select(
        *[F.col(f"`{c}`") for c in addresses.columns],
        "block_kind",
        to_address(F.col("block.low")).alias("first_ip"),
        to_address(F.col("block.high")).alias("last_ip"),
        "block.addresses",
    )

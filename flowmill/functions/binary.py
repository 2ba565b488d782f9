"""Little-endian integer fields in binary payloads, as column expressions.

The protocol frame is 8 bytes: a little-endian signed 32-bit address, then a
little-endian 32-bit event type ordinal. Decoding reads the bytes as hex,
reverses the byte order and converts the hex to a number; encoding goes the
other way. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _swap4(hex8: Column) -> Column:
    """Reverse the byte order of an 8-hex-digit string."""
    return F.concat(F.substring(hex8, 7, 2), F.substring(hex8, 5, 2),
                    F.substring(hex8, 3, 2), F.substring(hex8, 1, 2))


def le_int32(payload: Column, offset: int) -> Column:
    """The signed little-endian 32-bit integer at byte ``offset`` of ``payload``."""
    hex8 = F.substring(F.hex(payload), offset * 2 + 1, 8)
    unsigned = F.conv(_swap4(hex8), 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned).cast("int")


def le_int32_hex(value: Column) -> Column:
    """Upper-case hex of ``value`` as 4 little-endian bytes (two's complement)."""
    unsigned = F.when(value < 0, value.cast("bigint") + F.lit(2 ** 32)).otherwise(value.cast("bigint"))
    return _swap4(F.lpad(F.upper(F.conv(unsigned.cast("string"), 10, 16)), 8, "0"))


def dotted_ipv4(address: Column | str) -> Column:
    """The four bytes of a 32-bit address as unsigned numbers, most significant first."""
    a = F.col(address) if isinstance(address, str) else address
    parts = [F.shiftrightunsigned(a, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(a.isNotNull(), F.concat_ws(".", *parts))

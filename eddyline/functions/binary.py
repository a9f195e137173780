"""Column expressions for fixed-width integers in binary records and for IPv4 addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lpad,
    shiftleft,
    shiftright,
    substring,
    unhex,
)


def _to_little_endian_bytes(value: Column) -> list[Column]:
    return [shiftright(value, bits).bitwiseAND(255) for bits in (0, 8, 16, 24)]


def _swap_bytes(value: Column) -> Column:
    first, second, third, fourth = (
        byte.cast("int") for byte in _to_little_endian_bytes(value)
    )
    return shiftleft(first, 24) + shiftleft(second, 16) + shiftleft(third, 8) + fourth


def read_int32(record: Column | str, offset: int) -> Column:
    """Decode the little-endian signed 32-bit integer at byte ``offset`` in ``record``."""
    return _swap_bytes(
        conv(F.hex(substring(record, offset + 1, 4)), 16, 10).cast("bigint")
    )


def write_int32(value: Column) -> Column:
    """Encode ``value`` as four little-endian bytes."""
    unsigned = _swap_bytes(value).cast("bigint").bitwiseAND(0xFFFFFFFF)
    return unhex(lpad(F.hex(unsigned), 8, "0"))


def dotted_address(address: Column) -> Column:
    """Format a 32-bit IPv4 address in dotted-decimal notation, most significant byte first, e.g. ``10.0.6.156``."""
    return concat_ws(
        ".",
        *(byte.cast("string") for byte in reversed(_to_little_endian_bytes(address))),
    )

"""Java's 32-bit ``String.hashCode`` as a Spark SQL expression.

``h = 31 * h + unit`` over the UTF-16 code units of the string, wrapping at
32 bits.  The units are read from the UTF-16BE encoding as groups of four
hex digits, and the fold runs with ``aggregate`` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 4294967296  # 2**32


def utf16_units(s: Column) -> Column:
    """The UTF-16 code units of ``s`` as an array of integers."""
    hexed = F.hex(F.encode(s, "UTF-16BE"))
    groups = F.regexp_extract_all(hexed, F.lit("([0-9A-F]{4})"), 1)
    return F.transform(groups, lambda g: F.conv(g, 16, 10).cast("bigint"))


def java_string_hash_unsigned(s: Column) -> Column:
    """The hash as an unsigned 32-bit value in ``[0, 2**32)``."""
    return F.aggregate(
        utf16_units(s),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * F.lit(31) + u, F.lit(_MOD)),
    )


def java_string_hash(s: Column) -> Column:
    """Java's signed 32-bit ``hashCode`` of ``s`` as a long."""
    h = java_string_hash_unsigned(s)
    return F.when(h >= F.lit(_MOD // 2), h - F.lit(_MOD)).otherwise(h)


def abs_java_string_hash(s: Column) -> Column:
    """Absolute value, as a long, of Java's ``hashCode`` (``2**31`` for the minimum)."""
    return F.abs(java_string_hash(s))


def utf16_length(s: Column) -> Column:
    """Length of ``s`` in UTF-16 code units (supplementary characters count twice)."""
    return F.octet_length(F.encode(s, "UTF-16BE")) / F.lit(2)

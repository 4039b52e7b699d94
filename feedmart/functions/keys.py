"""Surrogate keys for dimension rows.

A key is computed from the natural key alone, so facts and dimensions get the same key without a
lookup join. Each part is written as ``<bytes>:<text>`` (``~`` for NULL) so that ("ab", "c") and
("a", "bc") differ and NULL is a value of its own; the first 15 hex digits of the MD5 of the
concatenation give a 60-bit BIGINT, with about 0.4 expected collisions among a billion ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "~"
KEY_HEX_DIGITS = 15


def _encoded(part: Column) -> Column:
    return F.coalesce(
        F.concat(F.octet_length(part).cast("string"), F.lit(":"), part), F.lit(NULL_PART)
    )


def surrogate_key(*parts: Column | str) -> Column:
    """BIGINT key of the given natural-key columns (collision-free in practice, NULL-aware)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat(*[_encoded(c) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")


def hash32_key(part: Column | str) -> Column:
    """The 31-bit ``abs(hash(x))`` key style, widened first so the minimum INT cannot overflow."""
    col = F.col(part) if isinstance(part, str) else part
    return F.abs(F.hash(col).cast("bigint"))

"""Time parsing and calendar keys. The session time zone is UTC (see ``feedmart.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, an optional fraction and a 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Naive ISO time as the extractors stamp records (fraction optional).
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
BATCH_FORMAT = "yyyyMMdd_HHmmss"
EXTRACTION_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO instant text to a UTC timestamp; any other text, or an impossible date, gives NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def local_time(text: Column | str) -> Column:
    """Naive ISO time (read as UTC) to a timestamp; NULL when it is not one."""
    t = _col(text)
    return F.when(t.rlike(ISO_LOCAL), F.try_to_timestamp(t))


def batch_time(batch_id: Column | str) -> Column:
    """Run stamp ``yyyyMMdd_HHmmss`` to a UTC timestamp."""
    return F.try_to_timestamp(_col(batch_id), F.lit(BATCH_FORMAT))


def epoch_seconds(seconds: Column | str) -> Column:
    """Epoch seconds (possibly fractional) to a timestamp with the fraction dropped."""
    return F.timestamp_seconds(F.floor(_col(seconds)))


def day_key(moment: Column | str) -> Column:
    """Calendar day as the integer yyyyMMdd, computed arithmetically (no string formatting)."""
    m = _col(moment)
    return (F.year(m) * 10000 + F.month(m) * 100 + F.dayofmonth(m)).cast("int")

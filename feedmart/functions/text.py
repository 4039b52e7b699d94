"""Word splitting for titles and headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of Unicode letters and decimal digits.
WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"
MIN_WORD_LENGTH = 3


def title_words(text: Column | str, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Distinct lower-cased words of at least ``min_length`` characters, as an array."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.split(F.lower(t), WORD_SEPARATOR)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= min_length))

"""Column expressions shared by every job. All are native Spark expressions (no Python UDFs),
so they compile into whole-stage code generation."""

from feedmart.functions.keys import surrogate_key
from feedmart.functions.measures import (
    engagement_score,
    keyword_sentiment,
    mixed_number,
    money,
    whole_number,
)
from feedmart.functions.text import title_words
from feedmart.functions.time import (
    batch_time,
    day_key,
    epoch_seconds,
    local_time,
    parse_instant,
)

__all__ = [
    "batch_time",
    "day_key",
    "engagement_score",
    "epoch_seconds",
    "keyword_sentiment",
    "local_time",
    "mixed_number",
    "money",
    "parse_instant",
    "surrogate_key",
    "title_words",
    "whole_number",
]

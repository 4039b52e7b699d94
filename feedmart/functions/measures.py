"""Measures derived per row: engagement, keyword sentiment and money values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weights of the engagement score: 0.6 x score + 0.4 x comments.
SCORE_WEIGHT = 0.6
COMMENTS_WEIGHT = 0.4
# Keyword sentiment: lower-case substrings, the positive word wins.
POSITIVE_WORD = "positive"
NEGATIVE_WORD = "negative"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement_score(
    score: Column | str = "score",
    comments: Column | str = "num_comments",
    score_weight: float = SCORE_WEIGHT,
    comments_weight: float = COMMENTS_WEIGHT,
) -> Column:
    """``score_weight * score + comments_weight * comments`` as DOUBLE; NULL if either is NULL."""
    return F.lit(float(score_weight)) * _col(score) + F.lit(float(comments_weight)) * _col(comments)


def keyword_sentiment(
    text: Column | str,
    positive: str = POSITIVE_WORD,
    negative: str = NEGATIVE_WORD,
) -> Column:
    """1 if the text holds ``positive``, else -1 if it holds ``negative``, else 0 (NULL text: 0).

    The test is a case-sensitive substring match, so 'nonpositive' counts and 'Positive' does not.
    """
    t = _col(text)
    return (
        F.when(t.contains(positive), F.lit(1))
        .when(t.contains(negative), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def mixed_number(value: Column | str) -> Column:
    """The set branch of a ``struct<double, long>`` JSON number, as DOUBLE."""
    v = _col(value)
    return F.coalesce(v.getField("long").cast("double"), v.getField("double"))


def money(value: Column | str, precision: int, scale: int = 2) -> Column:
    """Round a number half away from zero to ``scale`` places as ``DECIMAL(precision, scale)``.

    A DOUBLE is rounded from its shortest decimal form (1.005 gives 1.01). A struct<double, long>
    JSON number uses whichever branch is set. Values that do not fit give NULL.
    """
    v = _col(value)
    target = T.DecimalType(precision, scale)
    return F.coalesce(v.getField("long").try_cast(target), v.getField("double").try_cast(target))


def plain_money(value: Column | str, precision: int, scale: int = 2) -> Column:
    """As :func:`money` for a plain numeric column."""
    return _col(value).try_cast(T.DecimalType(precision, scale))


def whole_number(value: Column | str) -> Column:
    """A struct<double, long> JSON number as BIGINT with any fraction dropped (2500.7 -> 2500)."""
    v = _col(value)
    return F.coalesce(v.getField("long"), v.getField("double").try_cast("bigint"))

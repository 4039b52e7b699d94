"""Explicit schemas of every table the jobs read or write.

Reads never infer a schema: raw tables are wide JSON-born records whose inferred types would drift
between snapshots, and inference costs a full pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
MIXED_NUMBER = T.StructType([T.StructField("double", DOUBLE), T.StructField("long", LONG)])
RAW_DECIMAL = T.DecimalType(38, 12)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FEED_RESPONSES = _struct(
    ("response_id", LONG), ("feed", STRING), ("batch_id", STRING), ("scope", STRING),
    ("country", STRING), ("fetched_at", T.TimestampType()), ("status", INT), ("body", STRING),
)

FEED_SCOPES = _struct(
    ("feed", STRING), ("scope", STRING), ("country", STRING), ("max_records", INT),
    ("active", T.BooleanType()),
)

RAW_POSTS = _struct(
    ("post_id", STRING), ("title", STRING), ("author", STRING), ("subreddit", STRING),
    ("score", INT), ("upvote_ratio", DOUBLE), ("num_comments", INT), ("created_utc", DOUBLE),
    ("selftext", STRING), ("url", STRING), ("extraction_date", STRING), ("batch_id", STRING),
)

RAW_ARTICLES = _struct(
    ("title", STRING), ("description", STRING), ("source_name", STRING), ("author", STRING),
    ("published_at", STRING), ("url", STRING), ("category", STRING), ("country", STRING),
    ("extraction_date", STRING), ("batch_id", STRING),
)

RAW_COINS = _struct(
    ("coin_id", STRING), ("symbol", STRING), ("name", STRING), ("current_price", MIXED_NUMBER),
    ("market_cap", LONG), ("market_cap_rank", INT), ("price_change_24h", DOUBLE),
    ("price_change_percentage_24h", DOUBLE), ("total_volume", MIXED_NUMBER),
    ("last_updated", STRING), ("extraction_date", STRING), ("batch_id", STRING),
)

# Coin records as the extractor lands them: every JSON number kept as one wide decimal.
EXTRACTED_COINS = _struct(
    ("coin_id", STRING), ("symbol", STRING), ("name", STRING), ("current_price", RAW_DECIMAL),
    ("market_cap", RAW_DECIMAL), ("market_cap_rank", INT), ("price_change_24h", RAW_DECIMAL),
    ("price_change_percentage_24h", RAW_DECIMAL), ("total_volume", RAW_DECIMAL),
    ("last_updated", STRING), ("extraction_date", STRING), ("batch_id", STRING),
)

COIN_HISTORY = _struct(("coin_id", STRING), ("day", T.DateType()), ("close", DOUBLE))

NEWS_ARCHIVE = _struct(
    ("article_id", LONG), ("title", STRING), ("description", STRING), ("source_name", STRING),
    ("category", STRING), ("published_at", T.TimestampType()),
)

# Post records as the forum sends them.
SENT_POSTS = _struct(
    ("id", STRING), ("name", STRING), ("title", STRING), ("author", STRING), ("subreddit", STRING),
    ("score", LONG), ("upvote_ratio", DOUBLE), ("num_comments", LONG), ("created_utc", DOUBLE),
    ("selftext", STRING), ("url", STRING), ("over_18", T.BooleanType()), ("link_flair_text", STRING),
    ("batch_id", STRING),
)

RAW_TABLES = {"raw_posts": RAW_POSTS, "raw_articles": RAW_ARTICLES, "raw_coins": RAW_COINS}

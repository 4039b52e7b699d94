"""The star schema: a calendar, three entity dimensions and three observation facts.

Facts carry the same surrogate keys as their dimensions, computed from natural keys, so building a
fact needs no join or shuffle. Dimensions keep every distinct version of an entity's attributes
(``distinct``, a hash aggregate with map-side partial aggregation); the ``*_latest`` variants in
:mod:`feedmart.plans.latest` honour the declared primary keys instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions import (
    day_key,
    engagement_score,
    epoch_seconds,
    keyword_sentiment,
    money,
    parse_instant,
    surrogate_key,
    whole_number,
)
from feedmart.functions.measures import plain_money

# The warehouse calendar: 2024-01-01 through 2026-12-31 (1,096 days).
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
CONTENT_TYPE = "reddit_post"
STAR_TABLES = (
    "date_dim",
    "content_dim",
    "engagement_fact",
    "news_dim",
    "news_fact",
    "crypto_dim",
    "crypto_price_fact",
)


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    """Number of days in the calendar; it bounds the size of ``date_dim`` before it is built."""
    return (end - start).days + 1


def date_dim(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``: key, date, calendar parts and names."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = F.dayofweek(F.col("full_date"))
    return (
        spark.range(calendar_days(start, end), numPartitions=1)
        .select(day.alias("full_date"))
        .select(
            day_key("full_date").alias("date_key"),
            F.col("full_date"),
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            dow.alias("day_of_week"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            dow.isin(1, 7).alias("is_weekend"),
        )
    )


def content_key(post_id: Column | str = "post_id") -> Column:
    return surrogate_key(post_id)


def article_key(title: Column | str = "title", source: Column | str = "source_name") -> Column:
    return surrogate_key(title, source)


def crypto_key(coin_id: Column | str = "coin_id") -> Column:
    return surrogate_key(coin_id)


def content_rows(raw_posts: DataFrame) -> DataFrame:
    """Post attributes of every raw row, before deduplication."""
    return raw_posts.select(
        content_key().alias("content_key"),
        "post_id",
        "title",
        "subreddit",
        "author",
        F.lit(CONTENT_TYPE).alias("content_type"),
        epoch_seconds("created_utc").alias("created_at"),
    )


def content_dim(raw_posts: DataFrame) -> DataFrame:
    """Every distinct version of a post's attributes."""
    return content_rows(raw_posts).distinct()


def engagement_fact(raw_posts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per post observation, dated by the post's UTC creation day. ``carry`` names raw
    columns to keep (such as ``batch_id``)."""
    return raw_posts.select(
        content_key().alias("content_key"),
        day_key(epoch_seconds("created_utc")).alias("date_key"),
        F.col("score").alias("upvotes"),
        F.col("num_comments").alias("comments_count"),
        engagement_score("score", "num_comments").alias("engagement_score"),
        "upvote_ratio",
        *carry,
    )


def article_rows(raw_articles: DataFrame) -> DataFrame:
    return raw_articles.select(
        article_key().alias("article_key"),
        "title",
        "description",
        "source_name",
        "author",
        "category",
        "country",
        parse_instant("published_at").alias("published_at"),
    )


def news_dim(raw_articles: DataFrame) -> DataFrame:
    """Every distinct version of an article per category."""
    return article_rows(raw_articles).distinct()


def news_fact(raw_articles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per article observation, dated by its UTC publication day."""
    return raw_articles.select(
        article_key().alias("article_key"),
        day_key(parse_instant("published_at")).alias("date_key"),
        F.length("description").alias("description_length"),
        keyword_sentiment("description").alias("sentiment_score"),
        *carry,
    )


def coin_rows(raw_coins: DataFrame) -> DataFrame:
    return raw_coins.select(
        crypto_key().alias("crypto_key"), "coin_id", "symbol", "name", "market_cap_rank"
    )


def crypto_dim(raw_coins: DataFrame) -> DataFrame:
    """Every distinct combination of coin attributes and market-cap rank."""
    return coin_rows(raw_coins).distinct()


def _is_struct(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StructType)


def crypto_price_fact(raw_coins: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per coin quote, dated by the UTC day of its last update.

    Numbers may arrive as ``struct<double, long>`` (one branch per JSON type) or as one wide
    decimal, as the extractor lands them; both round the same way."""
    price = (
        money("current_price", 19)
        if _is_struct(raw_coins, "current_price")
        else plain_money("current_price", 19)
    )
    volume = (
        whole_number("total_volume")
        if _is_struct(raw_coins, "total_volume")
        else F.col("total_volume").try_cast("bigint")
    )
    return raw_coins.select(
        crypto_key().alias("crypto_key"),
        day_key(parse_instant("last_updated")).alias("date_key"),
        price.alias("current_price"),
        F.col("market_cap").try_cast("bigint").alias("market_cap"),
        volume.alias("total_volume"),
        plain_money("price_change_24h", 19).alias("price_change_24h"),
        plain_money("price_change_percentage_24h", 11).alias("price_change_percentage_24h"),
        *carry,
    )


def build_star(
    spark: SparkSession,
    raw_posts: DataFrame,
    raw_articles: DataFrame,
    raw_coins: DataFrame,
    dedupe: str = "distinct",
) -> dict[str, DataFrame]:
    """All seven star tables from the three raw tables, keyed by table name.

    ``dedupe="distinct"`` keeps every distinct version of an entity in its dimension (so joins on
    the key count each version); ``dedupe="latest"`` keeps one row per key, from the newest
    observation, which keeps joins one-to-one over long histories."""
    if dedupe == "distinct":
        dims = {
            "content_dim": content_dim(raw_posts),
            "news_dim": news_dim(raw_articles),
            "crypto_dim": crypto_dim(raw_coins),
        }
    elif dedupe == "latest":
        from feedmart.plans import latest

        dims = {
            "content_dim": latest.content_dim_latest(raw_posts),
            "news_dim": latest.news_dim_latest(raw_articles),
            "crypto_dim": latest.crypto_dim_latest(raw_coins),
        }
    else:
        raise ValueError(f"dedupe must be 'distinct' or 'latest', not {dedupe!r}")
    return {
        "date_dim": date_dim(spark),
        "content_dim": dims["content_dim"],
        "engagement_fact": engagement_fact(raw_posts),
        "news_dim": dims["news_dim"],
        "news_fact": news_fact(raw_articles),
        "crypto_dim": dims["crypto_dim"],
        "crypto_price_fact": crypto_price_fact(raw_coins),
    }


# Reference SQL (DuckDB) of the star tables, as common table expressions over the raw tables.
def _key_sql(*parts: str) -> str:
    encoded = " || ".join(f"coalesce(strlen({p})::VARCHAR || ':' || {p}, '~')" for p in parts)
    return f"('0x' || substr(md5({encoded}), 1, 15))::BIGINT"


def _day_key_sql(ts: str) -> str:
    return f"(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))::INTEGER"


def _instant_sql(text: str) -> str:
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
    return (
        f"CASE WHEN regexp_matches({text}, '{pattern}') "
        f"THEN timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END"
    )


def _epoch_sql(seconds: str) -> str:
    return f"make_timestamp(CAST(floor({seconds}) AS BIGINT) * 1000000)"


def _money_sql(struct: str, precision: int) -> str:
    return (
        f"coalesce(try_cast({struct}.long AS DECIMAL({precision},2)), "
        f"try_cast(CAST({struct}['double'] AS VARCHAR) AS DECIMAL({precision},2)))"
    )


KEY_SQL = _key_sql
DAY_KEY_SQL = _day_key_sql
INSTANT_SQL = _instant_sql
EPOCH_SQL = _epoch_sql

STAR_TABLES_SQL = f"""
WITH date_dim AS (
  SELECT {_day_key_sql('d')} AS date_key, d AS full_date, year(d)::INTEGER AS year,
         quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
         (dayofweek(d) + 1)::INTEGER AS day_of_week, dayname(d) AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY))
),
content_dim AS (
  SELECT DISTINCT {_key_sql('post_id')} AS content_key, post_id, title, subreddit, author,
         'reddit_post' AS content_type, {_epoch_sql('created_utc')} AS created_at
  FROM raw_posts
),
engagement_fact AS (
  SELECT {_key_sql('post_id')} AS content_key,
         {_day_key_sql(_epoch_sql('created_utc'))} AS date_key,
         score AS upvotes, num_comments AS comments_count,
         0.6::DOUBLE * score + 0.4::DOUBLE * num_comments AS engagement_score, upvote_ratio
  FROM raw_posts
),
news_dim AS (
  SELECT DISTINCT {_key_sql('title', 'source_name')} AS article_key, title, description,
         source_name, author, category, country, {_instant_sql('published_at')} AS published_at
  FROM raw_articles
),
news_fact AS (
  SELECT {_key_sql('title', 'source_name')} AS article_key,
         {_day_key_sql(_instant_sql('published_at'))} AS date_key,
         length(description)::INTEGER AS description_length,
         CASE WHEN contains(description, 'positive') THEN 1
              WHEN contains(description, 'negative') THEN -1 ELSE 0 END AS sentiment_score
  FROM raw_articles
),
crypto_dim AS (
  SELECT DISTINCT {_key_sql('coin_id')} AS crypto_key, coin_id, symbol, name, market_cap_rank
  FROM raw_coins
),
crypto_price_fact AS (
  SELECT {_key_sql('coin_id')} AS crypto_key,
         {_day_key_sql(_instant_sql('last_updated'))} AS date_key,
         {_money_sql('current_price', 19)} AS current_price,
         market_cap,
         coalesce(total_volume.long, try_cast(trunc(total_volume['double']) AS BIGINT)) AS total_volume,
         try_cast(CAST(price_change_24h AS VARCHAR) AS DECIMAL(19,2)) AS price_change_24h,
         try_cast(CAST(price_change_percentage_24h AS VARCHAR) AS DECIMAL(11,2))
           AS price_change_percentage_24h
  FROM raw_coins
)
"""

DATE_DIM_SQL = STAR_TABLES_SQL + "SELECT * FROM date_dim"
CONTENT_DIM_SQL = STAR_TABLES_SQL + "SELECT * FROM content_dim"
ENGAGEMENT_FACT_SQL = STAR_TABLES_SQL + "SELECT * FROM engagement_fact"
NEWS_DIM_SQL = STAR_TABLES_SQL + "SELECT * FROM news_dim"
NEWS_FACT_SQL = STAR_TABLES_SQL + "SELECT * FROM news_fact"
CRYPTO_DIM_SQL = STAR_TABLES_SQL + "SELECT * FROM crypto_dim"
CRYPTO_PRICE_FACT_SQL = STAR_TABLES_SQL + "SELECT * FROM crypto_price_fact"
BUILD_STAR_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for name in STAR_TABLES
)

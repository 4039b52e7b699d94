"""Dimensions that honour their declared keys: one row per entity, from its newest observation.

The newest observation is the raw row with the greatest ``batch_id``, then the latest
``extraction_date``; values of older observations never fill NULLs of the newest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import local_time, money
from feedmart.operators.latest import newest_per_key
from feedmart.plans import star
from feedmart.plans.star import INSTANT_SQL, KEY_SQL, EPOCH_SQL



def newest_order() -> tuple:
    """Order of observations: batch_id, then extraction time."""
    return (F.col("batch_id"), local_time("extraction_date"))


def latest_posts(raw_posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each post's newest raw observation, with ``columns`` (default: all). Naming the columns
    keeps the scan pruned, since the picked row travels through the aggregate whole."""
    return newest_per_key(raw_posts, ["post_id"], newest_order(), columns=columns)


def content_dim_latest(raw_posts: DataFrame) -> DataFrame:
    return star.content_rows(
        latest_posts(raw_posts, ["post_id", "title", "subreddit", "author", "created_utc"])
    )


def news_dim_latest(raw_articles: DataFrame) -> DataFrame:
    """One row per (title, source_name), NULL a value of its own; ties on time go to the
    smallest category, then the smallest url."""
    newest = newest_per_key(
        raw_articles,
        ["title", "source_name"],
        newest_order(),
        then_smallest=(F.col("category"), F.col("url")),
        columns=["title", "description", "source_name", "author", "category", "country", "published_at"],
    )
    return star.article_rows(newest)


def latest_coins(raw_coins: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each coin's newest raw quote, with ``columns`` (default: all)."""
    return newest_per_key(raw_coins, ["coin_id"], newest_order(), columns=columns)


def crypto_dim_latest(raw_coins: DataFrame) -> DataFrame:
    return star.coin_rows(latest_coins(raw_coins, ["coin_id", "symbol", "name", "market_cap_rank"]))


def latest_coin_quotes(raw_coins: DataFrame) -> DataFrame:
    """Each coin's most recent quote, whatever day it was taken."""
    cols = ["coin_id", "name", "batch_id", "market_cap_rank", "market_cap", "current_price"]
    return latest_coins(raw_coins, cols).select(
        "coin_id",
        "name",
        "batch_id",
        "market_cap_rank",
        F.col("market_cap").cast("bigint").alias("market_cap"),
        money("current_price", 19).alias("current_price"),
    )


# Reference SQL (DuckDB).
def local_time_sql(text: str) -> str:
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def newest_sql(table: str, keys: str, extra_order: str = "") -> str:
    return f"""(
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {keys}
      ORDER BY batch_id DESC, {local_time_sql('extraction_date')} DESC NULLS LAST{extra_order}) AS _rn
    FROM {table}) WHERE _rn = 1)"""


LATEST_POSTS_SQL = newest_sql("raw_posts", "post_id")
LATEST_COINS_SQL = newest_sql("raw_coins", "coin_id")

CONTENT_DIM_LATEST_SQL = f"""
SELECT {KEY_SQL('post_id')} AS content_key, post_id, title, subreddit, author,
       'reddit_post' AS content_type, {EPOCH_SQL('created_utc')} AS created_at
FROM {LATEST_POSTS_SQL}
"""

NEWS_DIM_LATEST_SQL = f"""
SELECT {KEY_SQL('title', 'source_name')} AS article_key, title, description, source_name, author,
       category, country, {INSTANT_SQL('published_at')} AS published_at
FROM {newest_sql('raw_articles', 'title, source_name', ', category ASC, url ASC')}
"""

CRYPTO_DIM_LATEST_SQL = f"""
SELECT {KEY_SQL('coin_id')} AS crypto_key, coin_id, symbol, name, market_cap_rank
FROM {LATEST_COINS_SQL}
"""

LATEST_COIN_QUOTES_SQL = f"""
SELECT coin_id, name, batch_id, market_cap_rank, market_cap,
       coalesce(try_cast(current_price.long AS DECIMAL(19,2)),
                try_cast(CAST(current_price['double'] AS VARCHAR) AS DECIMAL(19,2))) AS current_price
FROM {LATEST_COINS_SQL}
"""

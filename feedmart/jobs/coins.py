"""Jobs for coin-market analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs.star import star_tables
from feedmart.plans import coins, mentions
from feedmart.session import use_utc
from feedmart.sources import FeedTables


def _coins(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return FeedTables(spark, root).raw_coins()


def coin_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_daily_ohlc(_coins(spark, root))


def coin_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_moving_average(_coins(spark, root))


def coin_volatility(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_volatility(_coins(spark, root))


def coin_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_return_correlation(_coins(spark, root))


def market_dominance(spark: SparkSession, root: str) -> DataFrame:
    return coins.market_dominance(_coins(spark, root))


def coin_top_movers(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_top_movers(_coins(spark, root))


def coin_rank_moves(spark: SparkSession, root: str) -> DataFrame:
    return coins.coin_rank_moves(_coins(spark, root))


def crypto_rank_history(spark: SparkSession, root: str) -> DataFrame:
    return coins.crypto_rank_history(_coins(spark, root))


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    return coins.stale_prices(_coins(spark, root))


def sentiment_vs_market(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    returns = coins.daily_returns(FeedTables(spark, root).raw_coins())
    return coins.sentiment_vs_market(s["news_fact"], s["date_dim"], returns)


def coin_news_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How each coin's return differs on days when the news archive names it."""
    use_utc(spark)
    t = FeedTables(spark, root)
    return mentions.coin_news_reaction(t.news_archive(), t.raw_coins(), t.coin_history())

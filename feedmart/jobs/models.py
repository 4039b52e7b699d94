"""Jobs that learn from the feeds' tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.models import engagement, headlines, prices
from feedmart.session import use_utc
from feedmart.sources import FeedTables


def _tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(use_utc(spark), root)


def coin_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The next close of every coin, from all coins' daily closes."""
    return prices.coin_price_forecast(_tables(spark, root).coin_history())


def coin_return_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of coins whose daily returns move together."""
    return prices.coin_return_clusters(_tables(spark, root).coin_history())


def headline_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Learned sentiment of the descriptions that name none."""
    return headlines.headline_sentiment_model(_tables(spark, root).raw_articles())


def headline_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Topic sizes per news category and month."""
    return headlines.headline_topic_clusters(_tables(spark, root).raw_articles())


def post_engagement_model(spark: SparkSession, root: str) -> DataFrame:
    """The final score of every post, predicted from its first observation."""
    return engagement.post_engagement_model(_tables(spark, root).raw_posts())

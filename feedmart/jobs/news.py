"""Jobs for news analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import news
from feedmart.session import use_utc
from feedmart.sources import FeedTables


def news_source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return news.news_source_sentiment(FeedTables(spark, root).raw_articles())


def news_category_overlap(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return news.news_category_overlap(FeedTables(spark, root).raw_articles())

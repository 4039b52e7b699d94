"""Jobs for key-honouring dimensions and newest quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import latest
from feedmart.session import use_utc
from feedmart.sources import FeedTables


def _tables(spark: SparkSession, root: str) -> FeedTables:
    use_utc(spark)
    return FeedTables(spark, root)


def content_dim_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest.content_dim_latest(_tables(spark, root).raw_posts())


def news_dim_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest.news_dim_latest(_tables(spark, root).raw_articles())


def crypto_dim_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest.crypto_dim_latest(_tables(spark, root).raw_coins())


def latest_coin_quotes(spark: SparkSession, root: str) -> DataFrame:
    return latest.latest_coin_quotes(_tables(spark, root).raw_coins())

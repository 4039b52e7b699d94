"""Read the feed tables of a folder with explicit schemas.

A folder holds one Parquet dataset per table (``<name>.parquet``). Only the columns a plan uses are
read: the explicit schema is pruned by Catalyst to the plan's ``ReadSchema``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas


class FeedTables:
    """The raw feed tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def raw_posts(self) -> DataFrame:
        return self.read("raw_posts", schemas.RAW_POSTS)

    def raw_articles(self) -> DataFrame:
        return self.read("raw_articles", schemas.RAW_ARTICLES)

    def raw_coins(self) -> DataFrame:
        return self.read("raw_coins", schemas.RAW_COINS)

    def feed_responses(self) -> DataFrame:
        return self.read("feed_responses", schemas.FEED_RESPONSES)

    def feed_scopes(self) -> DataFrame:
        return self.read("feed_scopes", schemas.FEED_SCOPES)

    def coin_history(self) -> DataFrame:
        return self.read("coin_history", schemas.COIN_HISTORY)

    def news_archive(self) -> DataFrame:
        return self.read("news_archive", schemas.NEWS_ARCHIVE)

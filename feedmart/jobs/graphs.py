"""Jobs over communities and headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import communities, headlines
from feedmart.session import use_utc
from feedmart.sources import FeedTables


def community_author_components(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return communities.community_author_components(FeedTables(spark, root).raw_posts())


def community_pagerank(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return communities.community_pagerank(FeedTables(spark, root).raw_posts())


def near_duplicate_headlines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return headlines.near_duplicate_headlines(FeedTables(spark, root).raw_articles())

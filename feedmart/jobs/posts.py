"""Jobs for forum-post analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import deletions, posts, star
from feedmart.session import run_dir, use_utc
from feedmart.sources import FeedTables
from feedmart.sources.storage import new_version


def _posts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return FeedTables(spark, root).raw_posts()


def engagement_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return posts.engagement_by_hour(_posts(spark, root))


def author_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return posts.author_leaderboard(_posts(spark, root))


def author_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return posts.author_activity_span(_posts(spark, root))


def anomalous_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.anomalous_posts(_posts(spark, root))


def engagement_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return posts.engagement_percentiles(_posts(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return posts.approx_score_quantiles(_posts(spark, root))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return posts.approx_distinct_authors(_posts(spark, root))


def title_keyword_trends(spark: SparkSession, root: str) -> DataFrame:
    return posts.title_keyword_trends(_posts(spark, root))


def approx_top_title_words(spark: SparkSession, root: str) -> DataFrame:
    return posts.approx_top_title_words(_posts(spark, root))


def post_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return posts.post_lifecycle(_posts(spark, root))


def out_of_scope_posts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = FeedTables(spark, root)
    return posts.out_of_scope_posts(t.raw_posts(), t.feed_scopes())


def honour_deletions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the raw posts without the names of deleted authors, and the post dimension rebuilt from
    them, as a new version under ``out``; returns the cleaned posts."""
    version = new_version(out or run_dir(spark, "without-deleted"))
    deletions.hide_deleted_authors(_posts(spark, root)).write.parquet(f"{version}/raw_posts")
    cleaned = spark.read.parquet(f"{version}/raw_posts")
    star.content_dim(cleaned).write.parquet(f"{version}/content_dim")
    return cleaned

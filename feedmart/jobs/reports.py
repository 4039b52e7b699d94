"""Jobs that answer the five warehouse reports from the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import day_key, parse_instant
from feedmart.jobs.star import star_tables
from feedmart.plans import landings, reports, star
from feedmart.session import run_dir, written
from feedmart.sources import FeedTables
from feedmart.sources.storage import new_version


def _posts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Engagement fact, post dimension rows (not yet deduplicated) and calendar."""
    s = star_tables(spark, root)
    posts = FeedTables(spark, root).raw_posts()
    return s["engagement_fact"], star.content_rows(posts), s["date_dim"]


def reddit_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.reddit_engagement_summary(*_posts(spark, root))


def crypto_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return reports.crypto_daily_performance(s["crypto_price_fact"], s["crypto_dim"], s["date_dim"])


def news_sentiment_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    rows = star.article_rows(FeedTables(spark, root).raw_articles())
    return reports.news_sentiment_by_category(s["news_fact"], rows, s["date_dim"])


def top_subreddits(spark: SparkSession, root: str) -> DataFrame:
    fact, rows, _ = _posts(spark, root)
    return reports.top_subreddits(fact, rows)


def crypto_market_trends(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return reports.crypto_market_trends(s["crypto_price_fact"], s["crypto_dim"])


def weekend_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekend_engagement(*_posts(spark, root))


def subreddit_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.subreddit_monthly_growth(reddit_engagement_summary(spark, root))


def cross_feed_daily_digest(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    coins = FeedTables(spark, root).raw_coins()
    coin_days = coins.select(
        day_key(parse_instant("last_updated")).alias("date_key"), "coin_id"
    )
    return reports.cross_feed_daily_digest(
        s["date_dim"], s["engagement_fact"], s["news_fact"], coin_days
    )


def widen_calendar(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a calendar that holds every dated fact, in whole years, and the three calendar reports
    built with it, as a new version under ``out``. Returns the months gained per fact table."""
    tables = star_tables(spark, root)
    names = ("engagement_fact", "news_fact", "crypto_price_fact")
    gained = written(landings.undated_months({n: tables[n] for n in names}, tables["date_dim"]), "months-gained")
    first, last = gained.agg(F.min("year"), F.max("year")).first()
    start, end = star.CALENDAR_START, star.CALENDAR_END
    if first is not None:
        start, end = min(start, dt.date(first, 1, 1)), max(end, dt.date(last, 12, 31))
    version = new_version(out or run_dir(spark, "calendar"))
    star.date_dim(spark, start, end).write.parquet(f"{version}/date_dim")
    days = spark.read.parquet(f"{version}/date_dim")
    refreshed = {
        "reddit_engagement_summary": reports.reddit_engagement_summary(tables["engagement_fact"], tables["content_dim"], days),
        "crypto_daily_performance": reports.crypto_daily_performance(tables["crypto_price_fact"], tables["crypto_dim"], days),
        "news_sentiment_by_category": reports.news_sentiment_by_category(tables["news_fact"], tables["news_dim"], days),
    }
    for name, report in refreshed.items():
        report.write.parquet(f"{version}/{name}")
    return gained

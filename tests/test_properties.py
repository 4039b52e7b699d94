"""Properties that hold for any input: results do not depend on the shuffle partition count, fact
rows equal raw rows, every fact key is in its dimension, key-honouring dimensions have unique keys."""

import pytest

from feedmart.jobs import coins, latest, posts, reports
from feedmart.jobs.star import star_tables
from tests.oracle import assert_rows_match, rows_of

JOBS = [
    reports.reddit_engagement_summary,
    reports.news_sentiment_by_category,
    latest.content_dim_latest,
    posts.engagement_percentiles,
    posts.author_leaderboard,
    coins.crypto_rank_history,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_partition_count(spark, odd, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_rows_match(few, many)


def test_fact_rows_equal_raw_rows_and_keys_resolve(spark, odd):
    s = star_tables(spark, odd)
    from feedmart.sources import FeedTables

    t = FeedTables(spark, odd)
    assert s["engagement_fact"].count() == t.raw_posts().count()
    assert s["news_fact"].count() == t.raw_articles().count()
    assert s["crypto_price_fact"].count() == t.raw_coins().count()
    for fact, dim, key in (
        ("engagement_fact", "content_dim", "content_key"),
        ("news_fact", "news_dim", "article_key"),
        ("crypto_price_fact", "crypto_dim", "crypto_key"),
    ):
        assert s[fact].join(s[dim], key, "left_anti").count() == 0


@pytest.mark.parametrize(
    "job,key",
    [
        (latest.content_dim_latest, "content_key"),
        (latest.news_dim_latest, "article_key"),
        (latest.crypto_dim_latest, "crypto_key"),
    ],
)
def test_latest_dimensions_have_unique_keys(spark, odd, job, key):
    df = job(spark, odd)
    assert df.select(key).distinct().count() == df.count()

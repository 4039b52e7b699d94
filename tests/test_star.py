import pytest

from feedmart.jobs import reports as report_jobs
from feedmart.jobs import star as star_jobs
from feedmart.plans import reports, star
from tests.oracle import assert_matches_sql

STAR_CASES = [
    ("date_dim", star.DATE_DIM_SQL),
    ("content_dim", star.CONTENT_DIM_SQL),
    ("engagement_fact", star.ENGAGEMENT_FACT_SQL),
    ("news_dim", star.NEWS_DIM_SQL),
    ("news_fact", star.NEWS_FACT_SQL),
    ("crypto_dim", star.CRYPTO_DIM_SQL),
    ("crypto_price_fact", star.CRYPTO_PRICE_FACT_SQL),
]


@pytest.mark.parametrize("name,sql", STAR_CASES)
def test_star_table_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(star_jobs, name)(spark, sf001)
    assert_matches_sql(df, sql, sf001)


@pytest.mark.parametrize("name,sql", STAR_CASES)
def test_star_table_on_odd_rows(spark, odd, name, sql):
    df = getattr(star_jobs, name)(spark, odd)
    assert_matches_sql(df, sql, odd)


REPORT_CASES = [
    ("reddit_engagement_summary", reports.REDDIT_ENGAGEMENT_SUMMARY_SQL, False),
    ("news_sentiment_by_category", reports.NEWS_SENTIMENT_BY_CATEGORY_SQL, False),
    ("crypto_daily_performance", reports.CRYPTO_DAILY_PERFORMANCE_SQL, True),
    ("top_subreddits", reports.TOP_SUBREDDITS_SQL, True),
    ("crypto_market_trends", reports.CRYPTO_MARKET_TRENDS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", REPORT_CASES)
def test_report_matches_reference_sql(spark, sf001, name, sql, ordered):
    df = getattr(report_jobs, name)(spark, sf001)
    assert_matches_sql(df, sql, sf001, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", REPORT_CASES)
def test_report_on_odd_rows(spark, odd, name, sql, ordered):
    df = getattr(report_jobs, name)(spark, odd)
    assert_matches_sql(df, sql, odd, ordered=ordered)


def test_build_star_writes_and_counts(spark, sf0001, tmp_path):
    out = str(tmp_path / "star")
    got = {r.table_name: r.row_count for r in star_jobs.build_star(spark, sf0001, out).collect()}
    from tests.oracle import duck

    want = dict(duck(sf0001).execute(star.BUILD_STAR_SQL).fetchall())
    assert got == want
    assert got["date_dim"] == 1096
    again = {r.table_name: r.row_count for r in star_jobs.build_star(spark, sf0001, out).collect()}
    assert again == got


def test_build_star_latest_dimensions_honour_keys(spark, odd):
    from feedmart.plans.latest import CONTENT_DIM_LATEST_SQL, CRYPTO_DIM_LATEST_SQL, NEWS_DIM_LATEST_SQL
    from feedmart.sources import FeedTables

    t = FeedTables(spark, odd)
    tables = star.build_star(spark, t.raw_posts(), t.raw_articles(), t.raw_coins(), dedupe="latest")
    assert_matches_sql(tables["content_dim"], CONTENT_DIM_LATEST_SQL, odd)
    assert_matches_sql(tables["news_dim"], NEWS_DIM_LATEST_SQL, odd)
    assert_matches_sql(tables["crypto_dim"], CRYPTO_DIM_LATEST_SQL, odd)


def test_command_line_runs_a_job(spark, sf0001, tmp_path, capsys):
    from feedmart.__main__ import main

    out = str(tmp_path / "result")
    main(["top_subreddits", sf0001, out])
    assert spark.read.parquet(out).count() == 10

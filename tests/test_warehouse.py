import pytest

from feedmart.jobs import warehouse as wh_jobs
from feedmart.plans import reports
from feedmart.sources import responses
from tests.oracle import assert_matches_sql, duck, rows_of


def test_publish_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    got = wh_jobs.publish_reports(spark, sf001, out)
    assert_matches_sql(got, reports.PUBLISH_REPORTS_SQL, sf001)
    (version,) = list((tmp_path / "reports").iterdir())
    assert_matches_sql(
        spark.read.parquet(str(version / "reddit_engagement_summary")),
        reports.REDDIT_ENGAGEMENT_SUMMARY_SQL,
        sf001,
    )


def test_daily_run_counts_follow_extraction(spark, odd, tmp_path):
    out = str(tmp_path / "daily")
    got = dict(rows_of(wh_jobs.daily_run(spark, odd, out)))
    con = duck(odd)
    posts = con.execute(f"SELECT count(*) FROM ({responses.EXTRACT_REDDIT_POSTS_SQL})").fetchall()[0][0]
    articles = con.execute(f"SELECT count(*) FROM ({responses.EXTRACT_NEWS_ARTICLES_SQL})").fetchall()[0][0]
    coins = con.execute(f"SELECT count(*) FROM ({responses.EXTRACT_COIN_PRICES_SQL})").fetchall()[0][0]
    assert got["engagement_fact"] == posts
    assert got["news_fact"] == articles
    assert got["crypto_price_fact"] == coins
    assert got["date_dim"] == 1096
    crypto_dim = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT coin_id, symbol, name, market_cap_rank FROM ({responses.EXTRACT_COIN_PRICES_SQL}))"
    ).fetchall()[0][0]
    assert got["crypto_dim"] == crypto_dim
    again = dict(rows_of(wh_jobs.daily_run(spark, odd, out)))
    assert again == got
    assert spark.table("fact.engagement_fact").count() == posts


def test_daily_run_matches_reference_sql(spark, sf001, tmp_path):
    assert_matches_sql(
        wh_jobs.daily_run(spark, sf001, str(tmp_path / "daily")), wh_jobs.DAILY_RUN_SQL, sf001
    )

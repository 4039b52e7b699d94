"""Physical plan properties: no Python in batch plans, calendar broadcast, pruned scans,
co-located joins of bucketed tables."""

import pyarrow.parquet as pq
import pytest

from feedmart.jobs import reports as report_jobs
from feedmart.jobs import star as star_jobs
from feedmart.jobs import warehouse as warehouse_jobs
from feedmart.plans import star
from feedmart.plans.clustered import CLUSTER_WAREHOUSE_SQL, ClusteredWarehouse
from feedmart.sources import FeedTables, landing
from tests.oracle import assert_rows_match, duck


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.reddit_engagement_summary,
        report_jobs.news_sentiment_by_category,
        report_jobs.crypto_daily_performance,
        report_jobs.top_subreddits,
        report_jobs.crypto_market_trends,
    ],
)
def test_reports_stay_in_the_jvm(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


@pytest.mark.parametrize(
    "job", [report_jobs.reddit_engagement_summary, report_jobs.news_sentiment_by_category]
)
def test_calendar_is_broadcast(spark, sf0001, job):
    assert "BroadcastExchange" in plan_of(job(spark, sf0001))


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(star_jobs.engagement_fact(spark, sf0001))
    assert "ReadSchema: struct<post_id:string,score:int,upvote_ratio:double,num_comments:int,created_utc:double>" in plan


def test_clustered_tables_join_without_exchange(spark, sf0001, tmp_path):
    """The later load that the job ends with, and a further one, keep parts, order and counts."""
    counts = sorted(warehouse_jobs.cluster_warehouse(spark, sf0001, str(tmp_path / "wh")).collect())
    assert_rows_match(counts, duck(sf0001).execute(CLUSTER_WAREHOUSE_SQL).fetchall())
    wh = ClusteredWarehouse(spark, str(tmp_path / "wh")).create()
    tables = FeedTables(spark, sf0001)
    raw = {"raw_posts": tables.raw_posts(), "raw_articles": tables.raw_articles(), "raw_coins": tables.raw_coins()}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for _ in range(2):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            for fact, dim, key in (("engagement_fact", "content_dim", "content_key"), ("news_fact", "news_dim", "article_key")):
                joined = wh.read(f"fact.{fact}").join(wh.read(f"dim.{dim}"), key)
                plan = plan_of(joined)
                assert "SortMergeJoin" in plan
                assert "Exchange" not in plan
                assert joined.count() == star_job(fact)(raw, key).join(star_job(dim)(raw, key), key).count()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        for file in (tmp_path / "wh" / "fact").glob("*/*/*.parquet"):
            dates = [d or 0 for d in pq.ParquetFile(file).read(columns=["date_key"]).column(0).to_pylist()]
            assert dates == sorted(dates)
        snapshot = raw["raw_posts"].select("batch_id").first()[0]
        warehouse_jobs.load_snapshots(spark, wh, {name: rows.where(rows["batch_id"] <= snapshot) for name, rows in raw.items()})
        assert sorted(wh.parts_of_keys().collect()) == counts
        ids = wh.read("fact.engagement_fact").select("engagement_id")
        assert ids.count() == ids.distinct().count()


def star_job(name):
    source = {"engagement_fact": "raw_posts", "content_dim": "raw_posts", "news_fact": "raw_articles", "news_dim": "raw_articles"}[name]
    return lambda raw, key: getattr(star, name)(raw[source]).select(key)


def test_evolve_schema_fills_absent_fields(spark):
    # Two made-up snapshots; the later one gained a field.
    early = spark.createDataFrame([("p1", 10)], "post_id string, score int")
    late = spark.createDataFrame([("p2", 20, "news")], "post_id string, score int, link_flair_text string")
    rows = sorted(tuple(r) for r in landing.evolve_schema([early, late]).collect())
    assert rows == [("p1", 10, None), ("p2", 20, "news")]

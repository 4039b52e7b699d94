import json

import pytest

from feedmart import schemas
from feedmart.jobs import ingest as ingest_jobs
from feedmart.sources import responses
from tests.oracle import assert_matches_sql

CASES = [
    (ingest_jobs.rejected_responses, responses.REJECTED_RESPONSES_SQL),
    (ingest_jobs.ingest_report, responses.INGEST_REPORT_SQL),
    (ingest_jobs.extract_reddit_posts, responses.EXTRACT_REDDIT_POSTS_SQL),
    (ingest_jobs.extract_news_articles, responses.EXTRACT_NEWS_ARTICLES_SQL),
    (ingest_jobs.extract_coin_prices, responses.EXTRACT_COIN_PRICES_SQL),
    (ingest_jobs.discover_feed_schema, responses.DISCOVER_FEED_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root)


def test_extraction_counts_records_and_returns_its_own_runs(spark, sf0001, tmp_path):
    fetched, scopes = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("feed_responses", "feed_scopes"))
    runs = [r[0] for r in fetched.where("feed = 'news'").select("batch_id").distinct().orderBy("batch_id").collect()]
    early, late = fetched.where(fetched.batch_id <= runs[0]), fetched.where(fetched.batch_id > runs[0])
    first = ingest_jobs.extract_feed(spark, early, scopes, "news", str(tmp_path)).count()
    second = ingest_jobs.extract_feed(spark, late, scopes, "news", str(tmp_path))
    assert second.where(second.batch_id <= runs[0]).count() == 0
    assert first + second.count() == ingest_jobs.extract_news_articles(spark, sf0001, str(tmp_path / "whole")).count()
    counts = spark.read.parquet(str(tmp_path / "news-counts"))
    assert counts.count() == fetched.where("feed = 'news'").count()


def test_damaged_snapshot_files_are_named(spark, tmp_path):
    # Made-up snapshot files: a whole one, an empty one and one that was cut off.
    record = {name: None for name in schemas.RAW_POSTS.fieldNames()} | {"post_id": "a"}
    files = tmp_path / "files"
    files.mkdir()
    (files / "whole.json").write_text(json.dumps([record, record], indent=2))
    (files / "empty.json").write_text("[]")
    (files / "cut.json").write_text(json.dumps([record], indent=2)[:-20])
    rows = ingest_jobs.scan_post_snapshots(spark, str(files), str(tmp_path / "out"))
    assert [r.post_id for r in rows.where("source_file = 'whole.json'").collect()] == ["a", "a"]
    damaged = spark.read.parquet(str(tmp_path / "out" / "damaged-files")).collect()
    assert [r.source_file for r in damaged] == ["cut.json"]
